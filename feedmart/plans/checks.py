"""Contract, quality and table-management jobs over the tables in `folder`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import children as C
from feedmart.operators import contracts as K
from feedmart.operators import custom as U
from feedmart.operators import normalize as N
from feedmart.operators import quality as Q
from feedmart.operators import reports as R
from feedmart.operators import sinks as S
from feedmart.functions import variant as V
from feedmart.session import checkpointed, scratch_dir
from feedmart.sources import landing as L
from feedmart.tables import WAREHOUSE_SCHEMAS, column_names, read_table, schema_of


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def _good(spark: SparkSession, folder: str) -> DataFrame:
    return L.good(_landing(spark, folder))


def _log(spark: SparkSession, path: str, message: str) -> None:
    S.write_append(spark.createDataFrame([(message,)], "message string").withColumn("at", F.current_timestamp()), path)


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    return K.conform_to_schema(_good(spark, folder))


def coerce_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return K.coerce_lenient(_good(spark, folder))


def fill_required(spark: SparkSession, folder: str) -> DataFrame:
    return K.fill_required(_good(spark, folder))


def validate_strict(spark: SparkSession, folder: str) -> DataFrame:
    return K.validate_strict(_good(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_types(_good(spark, folder))


def check_modes(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_modes(_good(spark, folder))


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    return K.infer_schema(_good(spark, folder))


def evolve_table(spark: SparkSession, folder: str) -> DataFrame:
    """Schema changes that landed members would make to the roster table, applied when all are allowed.

    A set with any change that is not allowed leaves the table in the work folder as it was.
    """
    root = f"{scratch_dir(spark, 'evolve_table')}/faction_members"
    members = read_table(spark, folder, "faction_members")
    inferred = checkpointed(K.infer_schema(_good(spark, folder)))
    changes = checkpointed(K.evolve_table(members.schema, inferred))
    S.write_replace(members, root, refuse_empty=False)
    try:
        S.write_replace(K.apply_evolution(members, changes, inferred), root, refuse_empty=False)
    except K.ChangeRefused as refusal:
        _log(spark, f"{root}_refusals", str(refusal))
    return changes


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return Q.profile_table(read_table(spark, folder, "crime_slots"))


def quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    tables = {name: read_table(spark, folder, name) for name in WAREHOUSE_SCHEMAS}
    return Q.quality_alerts(tables, _landing(spark, folder))


def write_if_empty(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the treasury batch into a copy of the funds table only when that table is empty.

    Whether it was written is logged beside the table, in `<target>_writes`.
    """
    batch = N.flatten_faction_currency(_good(spark, folder)).select(*column_names("faction_funds"))
    if target is None:
        target = f"{scratch_dir(spark, 'write_if_empty')}/faction_funds"
        S.write_append(read_table(spark, folder, "faction_funds"), target)
    _log(spark, f"{target}_writes", "batch written" if S.write_if_empty(batch, target) else "nothing written")
    return spark.read.schema(schema_of("faction_funds")).parquet(target)


def write_checked(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the roster batch to a copy of the roster table only when the type audit is clean.

    Otherwise the table stays as it was, the refusal is logged in `<target>_refusals`, and the job
    fails with the number of violations.
    """
    good = _good(spark, folder)
    batch = N.flatten_members(good).select(*column_names("faction_members"))
    if target is None:
        target = f"{scratch_dir(spark, 'write_checked')}/faction_members"
        S.write_append(read_table(spark, folder, "faction_members"), target)
    try:
        S.write_checked(batch, K.check_types(good), target)
    except S.CheckFailed as failure:
        _log(spark, f"{target}_refusals", str(failure))
        raise
    return spark.read.schema(schema_of("faction_members")).parquet(target)


def manage_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the warehouse tables from field lists, load and describe them with row counts, then drop them."""
    work = scratch_dir(spark, "manage_tables")
    mgr = S.TableManager(spark)
    type_names = {"bigint": "INTEGER", "double": "FLOAT", "string": "STRING", "boolean": "BOOLEAN", "timestamp": "TIMESTAMP"}
    names = []
    counts = None
    for name in WAREHOUSE_SCHEMAS:
        fields = [
            {"name": f.name, "type": type_names[f.dataType.simpleString()], "mode": "NULLABLE", "description": f"{name}.{f.name}"}
            for f in schema_of(name).fields
        ]
        table = f"wh_{name}_{work.rsplit('-', 1)[-1]}"
        mgr.create_table(table, fields, f"{work}/{name}")
        read_table(spark, folder, name).write.insertInto(table)
        names.append(table)
        c = spark.table(table).agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(table))
        counts = c if counts is None else counts.unionByName(c)
    try:
        return checkpointed(mgr.describe(names).join(counts, "table_name"))
    finally:
        for table in names:
            mgr.delete_table(table)


# Sample report a user might submit: crimes and money per team for one status.
SAMPLE_SQL = """
SELECT faction_id, status, COUNT(DISTINCT id) AS crimes, SUM(rewards_money) AS money
FROM crime_slots
WHERE status = :status
GROUP BY faction_id, status
"""


def run_sql(spark: SparkSession, folder: str, sql: str = SAMPLE_SQL, params: dict | None = None) -> DataFrame:
    """Run user SQL over the warehouse tables with named parameters, all bound as text."""
    for name in WAREHOUSE_SCHEMAS:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    args = {k: str(v) for k, v in (params or {"status": "Successful"}).items()}
    return spark.sql(sql, args=args)


def normalize_children(spark: SparkSession, folder: str) -> DataFrame:
    """Crime records normalised into a parent table and one child table per array, summarised."""
    good = _good(spark, folder)
    recs = N.crime_records(N.current_crimes(good)).filter(V.is_object(F.col("rec")))
    tables = C.normalize_children(recs.select("response_id", F.col("pos").alias("record_pos"), "rec"), "crimes", ["response_id", "record_pos"])
    out = None
    for name, df in tables.items():
        s = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("columns"), "rows"
        )
        out = s if out is None else out.unionByName(s)
    return out


def _treasury_transform(good: DataFrame) -> DataFrame:
    """Sample user transform: team treasury polls to (team, poll time, points, money, funds per point)."""
    from feedmart.functions.text import team_id

    return good.select(
        "response_id",
        team_id(F.col("endpoint")).alias("faction_id"),
        F.col("fetched_at").alias("server_timestamp"),
        V.as_long(V.vget("payload", "$.points")).alias("points"),
        V.as_long(V.vget("payload", "$.money")).alias("money"),
    ).withColumn("money_per_point", F.try_divide(F.col("money").cast("double"), F.col("points").cast("double")))


TREASURY = U.CustomTransform(
    kind="currency",
    schema=schema_of("faction_funds").add("money_per_point", "double"),
    transform=_treasury_transform,
    required=("faction_id", "server_timestamp"),
)


def custom_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Route, transform, conform and load treasury responses with a user-registered transform."""
    accepted, rejected = U.run_custom(_landing(spark, folder), "currency", {"currency": TREASURY})
    work = scratch_dir(spark, "custom_transform")
    S.write_append(rejected, f"{work}/quarantine")
    S.write_append(accepted, f"{work}/treasury", ["faction_id"])
    return spark.read.parquet(f"{work}/treasury")


REPORTS = {
    "crime_earnings": lambda c, m, i: R.crime_earnings(c),
    "crime_roster": lambda c, m, i: R.crime_roster(c, m, i),
    "member_readiness": lambda c, m, i: R.member_readiness(m, c),
    "item_requirements": lambda c, m, i: R.item_requirements(c, i),
    "crime_overview": lambda c, m, i: R.crime_overview(c),
}


def publish_team_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the five reports, each to its own folder partitioned by team; count rows per team."""
    out = out or scratch_dir(spark, "publish_team_reports")
    crimes = read_table(spark, folder, "crime_slots")
    members = read_table(spark, folder, "faction_members")
    items = read_table(spark, folder, "item_catalog")
    result = None
    for name, build in REPORTS.items():
        root = f"{out}/{name}"
        report = build(crimes, members, items)
        S.write_replace(report, root, ["faction_id"], refuse_empty=False)
        counts = S.read_current(spark, root, report.schema).groupBy("faction_id").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.col("faction_id").cast("bigint").alias("faction_id"), "row_count"
        )
        result = counts if result is None else result.unionByName(counts)
    return result
