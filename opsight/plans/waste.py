"""Waste-register jobs: current register and archive, codes, name dimensions, KPIs and breakdowns.

The register keeps every saved version of an entry; the version with the
greatest ``updated_at`` is current, and a current version carrying
``deleted_at`` means the entry was deleted (it moves to the archive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import clean_label, normalize_name
from ..operators.aggregates import pareto
from ..operators.joins import fits_broadcast
from ..operators.tables import number_rows, pick_per_key
from ..session import read_table

NAME_DIMENSIONS = ["city", "site", "process", "waste", "packaging", "handler", "delivery"]
CODE_PATTERN = r"^WR[0-9]{8}$"


def current_versions(records: DataFrame) -> DataFrame:
    """The newest version of every entry, live or deleted."""
    return pick_per_key(records, "record_id", ["updated_at"], latest=True)


def register_state(records: DataFrame) -> DataFrame:
    cur = current_versions(records)
    return cur.withColumn("state", F.when(F.col("deleted_at").isNotNull(), F.lit("archived")).otherwise(F.lit("live")))


def live_entries(records: DataFrame) -> DataFrame:
    return current_versions(records).filter(F.col("deleted_at").isNull())


def waste_register_current(spark: SparkSession, base: str) -> DataFrame:
    """Current version of each entry with its state ('live' or 'archived')."""
    return register_state(read_table(spark, base, "waste_records"))


def publish_register(records: DataFrame, live_path: str, archive_path: str) -> tuple[str, str]:
    """Write the live register and the deletion archive as new table versions."""
    from ..sources.sinks import write_version
    state = register_state(records)
    live = state.filter(F.col("state") == "live").drop("state", "deleted_at")
    archive = state.filter(F.col("state") == "archived").drop("state")
    return write_version(live, live_path), write_version(archive, archive_path)


CURRENT_VERSIONS_SQL = """
cur AS (SELECT DISTINCT * FROM waste_records QUALIFY rank() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1),
live AS (SELECT * FROM cur WHERE deleted_at IS NULL)"""

WASTE_REGISTER_CURRENT_SQL = "WITH " + CURRENT_VERSIONS_SQL + """
SELECT *, CASE WHEN deleted_at IS NOT NULL THEN 'archived' ELSE 'live' END AS state FROM cur
"""


def assign_codes_frame(records: DataFrame, prefix: str = "WR", digits: int = 8) -> DataFrame:
    """Codes for current entries lacking one: the next free numbers after the highest code in use."""
    cur = current_versions(records).select("record_id", "code")
    pattern = f"^{prefix}[0-9]{{{digits}}}$"
    top = cur.filter(F.col("code").rlike(pattern)).agg(
        F.coalesce(F.max(F.substring("code", len(prefix) + 1, digits).cast("long")), F.lit(0))).scalar()
    coded = cur.filter(F.col("code").isNotNull()).select("record_id", "code", F.lit(False).alias("assigned"))
    todo = cur.filter(F.col("code").isNull()).select("record_id").withColumn("__m", top)
    numbered = number_rows(todo, ["record_id"], "__k").withColumn("__k", F.col("__k") + F.col("__m"))
    fresh = numbered.select("record_id", F.concat(F.lit(prefix), F.format_string(f"%0{digits}d", F.col("__k"))).alias("code"),
                            F.lit(True).alias("assigned"))
    return coded.unionByName(fresh)


def waste_code_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Final code of every current entry, assigning the next free eight-digit codes to entries without one."""
    return assign_codes_frame(read_table(spark, base, "waste_records"))


WASTE_CODE_ASSIGNMENT_SQL = "WITH " + CURRENT_VERSIONS_SQL + """,
m AS (SELECT coalesce(max(CAST(substr(code, 3, 8) AS BIGINT)), 0) AS m FROM cur WHERE regexp_matches(code, '^WR[0-9]{8}$'))
SELECT record_id, code, false AS assigned FROM cur WHERE code IS NOT NULL
UNION ALL
SELECT record_id, 'WR' || lpad(CAST(m.m + row_number() OVER (ORDER BY record_id) AS VARCHAR), 8, '0'), true
FROM cur, m WHERE code IS NULL
"""


def name_dimensions(live: DataFrame) -> dict[str, DataFrame]:
    """Per name field: (id, name) over distinct normalised names of live entries, ids in name order.

    All seven dimensions are numbered in one distributed pass over the
    distinct (field, name) pairs, numbering restarting per field.
    """
    pairs = live.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), normalize_name(f).alias("name"))
                                            for f in NAME_DIMENSIONS])).alias("p")).select("p.*")
    pairs = pairs.filter(F.col("name").isNotNull()).distinct()
    numbered = number_rows(pairs, ["name"], "id", by=["field"])
    return {f: numbered.filter(F.col("field") == f).select("id", "name") for f in NAME_DIMENSIONS}


def resolve_dimension_keys(live: DataFrame, dims: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(entries with all seven ids, rejected entries naming the first missing field)."""
    missing = F.lit(None).cast("string")
    for field in reversed(NAME_DIMENSIONS):
        missing = F.when(normalize_name(field).isNull(), F.lit(field)).otherwise(missing)
    checked = live.withColumn("missing_field", missing)
    rejected = checked.filter(F.col("missing_field").isNotNull())
    ok = checked.filter(F.col("missing_field").isNull())
    for field in NAME_DIMENSIONS:
        d = dims[field].select(F.col("id").alias(f"{field}_id"), F.col("name").alias(f"__{field}"))
        d = F.broadcast(d) if fits_broadcast(d) else d
        ok = ok.join(d, normalize_name(field) == F.col(f"__{field}"), "inner").drop(f"__{field}")
    return ok.select("record_id", *[f"{f}_id" for f in NAME_DIMENSIONS]), rejected


def waste_dimension_keys(spark: SparkSession, base: str) -> DataFrame:
    """Live entries with their seven name fields replaced by dimension ids."""
    live = live_entries(read_table(spark, base, "waste_records"))
    return resolve_dimension_keys(live, name_dimensions(live))[0]


def run_dimension_load(records: DataFrame, folder: str) -> dict[str, str]:
    """Write the seven name dimensions (id, name), the keyed entries and the rejected ones with their missing field.

    Every table gets a new version below ``folder``; returns the path of each.
    """
    from ..sources.sinks import write_version
    live = live_entries(records)
    dims = name_dimensions(live)
    keyed, rejected = resolve_dimension_keys(live, dims)
    return {name: write_version(df, f"{folder}/{name}") for name, df in {**dims, "entries": keyed, "rejected": rejected}.items()}


def _norm_sql(c):
    return f"lower(regexp_replace(trim({c}), ' +', ' ', 'g'))"


def _dims_sql():
    ctes, joins, cols = [], [], []
    for f in NAME_DIMENSIONS:
        ctes.append(f"d_{f} AS (SELECT name, row_number() OVER (ORDER BY name) AS id FROM "
                    f"(SELECT DISTINCT {_norm_sql(f)} AS name FROM live WHERE {f} IS NOT NULL))")
        joins.append(f"JOIN d_{f} ON d_{f}.name = {_norm_sql('l.' + f)}")
        cols.append(f"d_{f}.id AS {f}_id")
    return ("WITH " + CURRENT_VERSIONS_SQL + ",\n" + ",\n".join(ctes) + "\nSELECT l.record_id, " + ", ".join(cols)
            + "\nFROM live l " + " ".join(joins) + "\n")


WASTE_DIMENSION_KEYS_SQL = _dims_sql()


def waste_kpis_frame(records: DataFrame, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Entries, certificates received and pending, tonnes and hazard shares by weight (one row)."""
    live = live_entries(records)
    if date_from:
        live = live.filter(F.col("record_date") >= F.lit(date_from).cast("date"))
    if date_to:
        live = live.filter(F.col("record_date") <= F.lit(date_to).cast("date"))
    cert, hz = clean_label("certificate"), clean_label("hazard")
    agg = live.agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(cert == "received").alias("received"),
        F.count_if(cert == "pending").alias("pending"), (F.sum("kg") / 1000.0).alias("tonnes"),
        F.sum("kg").alias("__kg"),
        F.sum(F.when(hz == "hazardous", F.col("kg"))).alias("__h"),
        F.sum(F.when(hz == "non-hazardous", F.col("kg"))).alias("__n"),
        F.sum(F.when(hz == "special", F.col("kg"))).alias("__s"))

    def share(c):
        return F.when(F.coalesce(F.col("__kg"), F.lit(0.0)) != 0, F.coalesce(F.col(c), F.lit(0.0)) * 100.0 / F.col("__kg")).otherwise(F.lit(0.0))

    return agg.select("entries", "received", "pending", "tonnes", share("__h").alias("hazardous_pct"),
                      share("__n").alias("non_hazardous_pct"), share("__s").alias("special_pct"))


def waste_kpis(spark: SparkSession, base: str, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Waste-register headline figures."""
    return waste_kpis_frame(read_table(spark, base, "waste_records"), date_from, date_to)


WASTE_KPIS_SQL = "WITH " + CURRENT_VERSIONS_SQL + """,
a AS (SELECT count(*) AS entries, count(*) FILTER (WHERE lower(trim(certificate)) = 'received') AS received,
             count(*) FILTER (WHERE lower(trim(certificate)) = 'pending') AS pending, sum(kg) / 1000.0 AS tonnes,
             sum(kg) AS kg, sum(kg) FILTER (WHERE lower(trim(hazard)) = 'hazardous') AS h,
             sum(kg) FILTER (WHERE lower(trim(hazard)) = 'non-hazardous') AS n,
             sum(kg) FILTER (WHERE lower(trim(hazard)) = 'special') AS s FROM live)
SELECT entries, received, pending, tonnes,
       CASE WHEN coalesce(kg, 0) <> 0 THEN coalesce(h, 0) * 100.0 / kg ELSE 0.0 END AS hazardous_pct,
       CASE WHEN coalesce(kg, 0) <> 0 THEN coalesce(n, 0) * 100.0 / kg ELSE 0.0 END AS non_hazardous_pct,
       CASE WHEN coalesce(kg, 0) <> 0 THEN coalesce(s, 0) * 100.0 / kg ELSE 0.0 END AS special_pct
FROM a
"""


def waste_breakdowns(spark: SparkSession, base: str) -> DataFrame:
    """Tonnes and entries by month, waste, hazard, city and site x hazard, in one grouped pass."""
    live = live_entries(read_table(spark, base, "waste_records"))
    month = F.date_format(F.trunc("record_date", "month"), "yyyy-MM-dd")
    null = F.lit(None).cast("string")
    sets = F.array(
        F.struct(F.lit("month").alias("breakdown"), month.alias("key1"), null.alias("key2")),
        F.struct(F.lit("waste").alias("breakdown"), normalize_name("waste").alias("key1"), null.alias("key2")),
        F.struct(F.lit("hazard").alias("breakdown"), normalize_name("hazard").alias("key1"), null.alias("key2")),
        F.struct(F.lit("city").alias("breakdown"), normalize_name("city").alias("key1"), null.alias("key2")),
        F.struct(F.lit("site_hazard").alias("breakdown"), normalize_name("site").alias("key1"),
                 normalize_name("hazard").alias("key2")),
    )
    rows = live.select("kg", F.explode(sets).alias("g")).select("g.*", "kg")
    rows = rows.filter(F.col("key1").isNotNull() & ((F.col("breakdown") != "site_hazard") | F.col("key2").isNotNull()))
    return rows.groupBy("breakdown", "key1", "key2").agg(F.count(F.lit(1)).alias("entries"),
                                                         (F.sum("kg") / 1000.0).alias("tonnes"))


WASTE_BREAKDOWNS_SQL = "WITH " + CURRENT_VERSIONS_SQL + f""",
g AS (SELECT 'month' AS breakdown, strftime(CAST(date_trunc('month', record_date) AS DATE), '%Y-%m-%d') AS key1,
             CAST(NULL AS VARCHAR) AS key2, kg FROM live
      UNION ALL SELECT 'waste', {_norm_sql('waste')}, NULL, kg FROM live
      UNION ALL SELECT 'hazard', {_norm_sql('hazard')}, NULL, kg FROM live
      UNION ALL SELECT 'city', {_norm_sql('city')}, NULL, kg FROM live
      UNION ALL SELECT 'site_hazard', {_norm_sql('site')}, {_norm_sql('hazard')}, kg FROM live)
SELECT breakdown, key1, key2, count(*) AS entries, sum(kg) / 1000.0 AS tonnes FROM g
WHERE key1 IS NOT NULL AND (breakdown <> 'site_hazard' OR key2 IS NOT NULL) GROUP BY 1, 2, 3
"""


def waste_pareto(spark: SparkSession, base: str) -> DataFrame:
    """Pareto of waste types by tonnes with cumulative percent (1 dp, halves away from zero)."""
    live = live_entries(read_table(spark, base, "waste_records")).filter(F.col("kg").isNotNull())
    per = live.groupBy(normalize_name("waste").alias("waste")).agg((F.sum("kg") / 1000.0).alias("tonnes"))
    out = pareto(per, "waste", "tonnes")
    return out.select("rank", "waste", "tonnes", F.round("cumulative_pct", 1).alias("cumulative_pct"))


WASTE_PARETO_SQL = "WITH " + CURRENT_VERSIONS_SQL + f""",
p AS (SELECT {_norm_sql('waste')} AS waste, sum(kg) / 1000.0 AS tonnes FROM live WHERE kg IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY tonnes DESC, waste) AS INTEGER) AS rank, waste, tonnes,
       round(100.0 * sum(tonnes) OVER (ORDER BY tonnes DESC, waste ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / sum(tonnes) OVER (), 1) AS cumulative_pct
FROM p
"""
