"""Creating the shop database and loading its insert batches.

``setup_shop_catalog`` creates namespace ``shop`` and its four empty typed
tables (idempotent), recording each column's rules in its comment.

``load_shop_batches`` applies insert batches the way a constrained database
would: units of (batch_id, table) are applied in ascending batch order and,
inside a batch, customers, products, orders, order items. A unit is accepted
only if none of its rows breaks a rule, where key, e-mail and reference
rules look at the rows accepted so far.

All row work is set-based. Each row is annotated once with its local rule
flags and, per key, e-mail and reference, the set of units holding
that value. Only a summary per unit (bounded by the number of units, not of
rows) reaches the driver, where the accept/reject decision runs in unit order
because each unit depends on the decisions before it. The accepted units are
then applied to every row as a hashed set test (bounded by the number of
units) to count and record each row's violations.

``validated_append`` inserts one batch into a stored table only if none of
its rows breaks a rule, checking keys, e-mails and references against the
stored rows.

Rows that the tables already hold count as one unit, accepted before all others.

All decisions are stored in ``<namespace>.load_plan`` before anything is applied. Then accepted
units are appended one by one, each logged in ``<namespace>.load_log``. A stop
therefore leaves a state that the shop had after some unit, and the next run resumes at the
first unapplied one.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_spark.functions.text import fold_key
from retail_spark.operators.constraints import (
    SHOP_TABLES,
    SPECS_BY_NAME,
    TableSpec,
    apply_defaults,
    check_violations,
    length_violations,
    not_null_violations,
    table_schema,
    type_violations,
)
from retail_spark.session import checkpointed, new_output_dir, work_root
from retail_spark.sources.tables import read_table

UNIT = "_unit"
_RANK = {s.name: i for i, s in enumerate(SHOP_TABLES)}
_N_TABLES = len(SHOP_TABLES)
STORED = -1
"""The unit of rows that the tables held before."""

LOG_SCHEMA = (
    "source string, batch_id bigint, table_name string, row_count bigint, "
    "violation_count bigint, accepted boolean"
)
RESULT_COLUMNS = ["batch_id", "table_name", "row_count", "violation_count", "accepted"]


# --- catalog -----------------------------------------------------------------------


def _comment(spec: TableSpec, name: str) -> str:
    rule = spec.rule(name)
    parts = ["required" if rule.required else "optional"]
    if name == spec.key:
        parts.append("primary key")
    if rule.max_length:
        parts.append(f"max length {rule.max_length}")
    if rule.default is not None:
        parts.append(f"default {_default_text(rule.default)}")
    if name in spec.unique_folded:
        parts.append("unique ignoring case and accents")
    parts += [f"check {c.name}" for c in spec.checks if c.column == name]
    parts += [f"references {r.parent}.{r.parent_key}" for r in spec.references if r.column == name]
    return "; ".join(parts)


def _default_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def setup_shop_catalog(
    spark: SparkSession,
    source_schemas: dict,
    namespace: str = "shop",
    location: str | None = None,
) -> DataFrame:
    """Create ``namespace`` and its four empty tables if absent; existing
    tables and rows are left alone. Column types come from the input tables
    (``source_schemas``: input table name to schema) without the batch id.

    Returns one row per column: table_name, column_name, data_type, required,
    max_length, default_value, primary_key.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")
    rows = []
    for spec in SHOP_TABLES:
        schema = table_schema(source_schemas[spec.source], spec)
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()} COMMENT '{_comment(spec, f.name)}'"
            for f in schema.fields
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace}.{spec.name} ({cols}) USING parquet "
            f"TBLPROPERTIES ('primary_key' = '{spec.key}')"
        )
        for c in spark.catalog.listColumns(f"{namespace}.{spec.name}"):
            rule = spec.rule(c.name)
            rows.append(
                (
                    spec.name,
                    c.name,
                    c.dataType,
                    rule.required,
                    rule.max_length,
                    _default_text(rule.default),
                    c.name == spec.key,
                )
            )
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, data_type string, required boolean, "
        "max_length int, default_value string, primary_key boolean",
    )


def _shop_location(spark: SparkSession, namespace: str) -> str:
    return f"{work_root(spark)}/{namespace}.db"


def shop_catalog_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create namespace ``shop`` and its empty typed tables from the shop
    input tables' schemas; describe every column's rules."""
    schemas = {s.source: read_table(spark, base_dir, s.source).schema for s in SHOP_TABLES}
    return setup_shop_catalog(spark, schemas, "shop", _shop_location(spark, "shop"))


def fill_insert_defaults(batch: DataFrame, spec: TableSpec, schema) -> DataFrame:
    """Complete an insert batch that omits columns: each omitted column gets
    its declared default (is_premium false, stock_qty 0, status Pending,
    discount_pct 0; null where none is declared), in ``schema`` order. A
    column present with null stays null."""
    return apply_defaults(batch, spec, schema)


def validated_append(
    spark: SparkSession, namespace: str, table: str, batch: DataFrame
) -> DataFrame:
    """Insert ``batch`` into ``<namespace>.<table>`` only if none of its rows
    breaks a rule of the table; return the violations (empty when appended).

    Omitted columns get their defaults, values must fit the declared types,
    and key, e-mail and reference rules are checked against the stored rows
    as well as within the batch. The batch is materialised first, so the rows
    checked are the rows written. Rows: rule, column_name, id.
    """
    spec = SPECS_BY_NAME[table]
    target = spark.table(f"{namespace}.{spec.name}")
    types = target.schema
    raw = checkpointed(apply_defaults(batch, spec, StructType([*types.fields])))
    fits = type_violations(raw, types, spec.key).select(
        F.lit("type").alias("rule"), "column_name", "id"
    )
    rows = raw.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in types.fields]
    ).withColumn(spec.batch_col, F.lit(0).cast("long"))
    key = F.col(spec.key)
    found = [
        fits,
        not_null_violations(rows, spec, table).select(
            F.lit("not null").alias("rule"), "column_name", "id"
        ),
        length_violations(rows, spec, table).select(
            F.concat(F.lit("max length "), F.col("max_length").cast("string")).alias("rule"),
            "column_name",
            "id",
        ),
        check_violations(rows, spec, table).select(
            "rule",
            F.coalesce(
                *[F.when(F.col("rule") == ch.name, F.lit(ch.column)) for ch in spec.checks],
                F.lit(None).cast("string"),
            ).alias("column_name"),
            "id",
        ),
    ]
    repeated = rows.groupBy(key.alias("_k")).count().where("count > 1").select("_k")
    stored_keys = target.select(key.alias("_k"))
    for keys in (repeated, stored_keys):
        found.append(
            rows.join(keys, key == F.col("_k"), "left_semi").select(
                F.lit("primary key").alias("rule"), F.lit(spec.key).alias("column_name"),
                key.cast("long").alias("id"),
            )
        )
    for col in spec.unique_folded:
        folded = fold_key(col)
        taken = (
            target.select(folded.alias("_e"))
            .unionByName(rows.groupBy(folded.alias("_e")).count().where("count > 1").select("_e"))
            .where(F.col("_e").isNotNull())
        )
        found.append(
            rows.join(taken, folded == F.col("_e"), "left_semi").select(
                F.lit("unique").alias("rule"), F.lit(col).alias("column_name"),
                key.cast("long").alias("id"),
            )
        )
    for ref in spec.references:
        parent = spark.table(f"{namespace}.{ref.parent}").select(F.col(ref.parent_key).alias("_p"))
        found.append(
            rows.where(F.col(ref.column).isNotNull())
            .join(parent, F.col(ref.column) == F.col("_p"), "left_anti")
            .select(
                F.lit("foreign key").alias("rule"), F.lit(ref.column).alias("column_name"),
                key.cast("long").alias("id"),
            )
        )
    violations = found[0]
    for f in found[1:]:
        violations = violations.unionByName(f)
    violations = checkpointed(violations)
    if violations.isEmpty():
        rows.select(*types.fieldNames()).write.insertInto(f"{namespace}.{spec.name}")
    return violations


# --- annotation ------------------------------------------------------------------


def _units(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.withColumn(UNIT, F.col(spec.batch_col) * _N_TABLES + _RANK[spec.name])


def _unit_counts(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Per non-null value: the units holding it, each with its row count
    there, as a sorted array of (u, n). Pairs are counted map-side first, so
    a value repeated on many rows is reduced before the shuffle; the array
    is bounded by the number of units."""
    pairs = (
        df.where(value.isNotNull())
        .groupBy(value.alias(f"_{name}_value"), F.col(UNIT).alias("u"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy(f"_{name}_value").agg(
        F.array_sort(F.collect_list(F.struct("u", "n"))).alias(f"_{name}_info")
    )


def _units_of(info: str) -> Column:
    return F.transform(F.col(info), lambda x: x["u"])


def _repeated_in_unit(info: str) -> Column:
    return F.coalesce(
        F.exists(F.col(info), lambda x: (x["u"] == F.col(UNIT)) & (x["n"] > 1)), F.lit(False)
    )


def _annotate(rows: dict[str, DataFrame], stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's rows with their unit, local rule flags, and the units
    holding their key, folded e-mail and references. One (value -> units)
    aggregate per table serves both its own key rule and its children's
    references. ``stored`` holds the rows of each table that are there already."""

    def units_of(spec: TableSpec, value: Column, name: str) -> DataFrame:
        sides = [df.select(value.alias("_value"), UNIT) for df in (rows[spec.name], stored[spec.name])]
        return _unit_counts(sides[0].union(sides[1]), F.col("_value"), name)

    key_info = {spec.name: units_of(spec, F.col(spec.key), "key") for spec in SHOP_TABLES}
    out = {}
    # The annotation is deterministic (joins, aggregates, sorted arrays), so
    # it is cached rather than checkpointed: a partition lost with an executor
    # is recomputed to the same rows.
    for spec in SHOP_TABLES:
        df = rows[spec.name]
        local = []
        local += [F.col(c.name).isNull() for c in spec.columns if c.required]
        local += [F.length(c.name) > c.max_length for c in spec.columns if c.max_length]
        local += [F.coalesce(~ch.test(F.col(ch.column)), F.lit(False)) for ch in spec.checks]

        kinfo = key_info[spec.name]
        a = df.join(kinfo, df[spec.key] == kinfo["_key_value"], "left")
        local.append(_repeated_in_unit("_key_info"))
        a = a.withColumn("_key_units", _units_of("_key_info"))

        for col in spec.unique_folded:
            einfo = units_of(spec, fold_key(col), "email")
            a = a.join(einfo, fold_key(a[col]) == einfo["_email_value"], "left")
            local.append(_repeated_in_unit("_email_info"))
            a = a.withColumn("_email_units", _units_of("_email_info"))

        for i, ref in enumerate(spec.references):
            pinfo = key_info[ref.parent].withColumnsRenamed(
                {"_key_value": f"_ref{i}_value", "_key_info": f"_ref{i}_info"}
            )
            a = a.join(pinfo, a[ref.column] == pinfo[f"_ref{i}_value"], "left")
            # Parent units applied before this one (parents come first in a batch).
            a = a.withColumn(
                f"_ref{i}",
                F.when(
                    F.col(ref.column).isNotNull(),
                    F.filter(
                        F.coalesce(_units_of(f"_ref{i}_info"), F.array().cast("array<bigint>")),
                        lambda u: u < F.col(UNIT),
                    ),
                ),
            )

        a = a.withColumn("_local", F.greatest(*[F.coalesce(x, F.lit(False)) for x in local]))
        keep = [*df.columns, "_local", "_key_units"]
        keep += ["_email_units"] if spec.unique_folded else []
        keep += [f"_ref{i}" for i in range(len(spec.references))]
        out[spec.name] = a.select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    return out


def _earlier(units_col: str) -> Column:
    return F.filter(F.col(units_col), lambda u: u < F.col(UNIT))


# --- decision -----------------------------------------------------------------------


def _unit_summary(annotated: dict[str, DataFrame]) -> list:
    """Everything the decision needs, one row per unit and bounded by the
    number of units: whether any row breaks a local rule (``bad``), the
    earlier units holding one of its keys or e-mails (``deps``), and the
    distinct sets of parent units that could supply its references
    (``clauses``). One aggregation per table, collected in one job."""
    empty_units = F.array().cast("array<bigint>")
    parts = []
    for spec in SHOP_TABLES:
        a = annotated[spec.name]
        earlier = [F.coalesce(_earlier("_key_units"), empty_units)]
        if spec.unique_folded:
            earlier.append(F.coalesce(_earlier("_email_units"), empty_units))
        row_deps = earlier[0] if len(earlier) == 1 else F.array_union(*earlier)
        clauses = [F.collect_set(F.col(f"_ref{i}")) for i in range(len(spec.references))]
        parts.append(
            a.groupBy(F.col(UNIT).alias("unit")).agg(
                F.max("_local").alias("bad"),
                F.array_distinct(F.flatten(F.collect_set(row_deps))).alias("deps"),
                (
                    F.flatten(F.array(*clauses))
                    if clauses
                    else F.array().cast("array<array<bigint>>")
                ).alias("clauses"),
            )
        )
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return summary.collect()


def _decide(annotated: dict[str, DataFrame]) -> dict[int, bool]:
    """Accept or reject every unit, in unit order. A unit is accepted when
    no row breaks a local rule, no earlier accepted unit holds one of its
    keys or e-mails, and every reference has an accepted parent unit."""
    summary = {r.unit: r for r in _unit_summary(annotated)}
    accepted = {STORED: True}
    for u in sorted(summary):
        r = summary[u]
        ok = not r.bad
        ok = ok and not any(accepted.get(v, False) for v in r.deps)
        ok = ok and all(any(accepted.get(p, False) for p in c) for c in r.clauses)
        accepted[u] = ok
    return accepted


def _violation_flags(spec: TableSpec, accepted_units: list[int]) -> dict[str, Column]:
    """Per-row rule flags given the accepted units. Membership is an ``isin``
    over the accepted units, which the optimizer turns into a hashed set, so
    the cost per row does not grow with the number of units."""

    def accepted(v: Column) -> Column:
        return v.isin(*accepted_units) if accepted_units else F.lit(False)

    flags = {"key_taken": F.exists(_earlier("_key_units"), accepted)}
    if spec.unique_folded:
        flags["email_taken"] = F.exists(_earlier("_email_units"), accepted)
    for i in range(len(spec.references)):
        flags[f"ref{i}_missing"] = F.coalesce(~F.exists(F.col(f"_ref{i}"), accepted), F.lit(False))
    return flags


def _violation_details(a: DataFrame, spec: TableSpec, flags: dict[str, Column]) -> DataFrame:
    """One row per (row, broken rule): batch_id, table_name, rule, column_name, id."""
    items = []

    def add(cond, rule, column):
        items.append(
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))
        )

    for c in spec.columns:
        if c.required:
            add(F.col(c.name).isNull(), "not null", c.name)
        if c.max_length:
            add(F.length(c.name) > c.max_length, f"max length {c.max_length}", c.name)
    for ch in spec.checks:
        add(F.coalesce(~ch.test(F.col(ch.column)), F.lit(False)), ch.name, ch.column)
    add(flags["key_taken"], "primary key", spec.key)
    if spec.unique_folded:
        add(flags["email_taken"], "unique", spec.unique_folded[0])
    for i, ref in enumerate(spec.references):
        add(flags[f"ref{i}_missing"], "foreign key", ref.column)
    return a.select(
        F.col(spec.batch_col).alias("batch_id"),
        F.lit(spec.name).alias("table_name"),
        F.explode(F.array_compact(F.array(*items))).alias("v"),
        F.col(spec.key).cast("long").alias("id"),
    ).select("batch_id", "table_name", "v.rule", "v.column_name", "id")


def _unit_results(annotated, accepted: dict[int, bool]) -> tuple[DataFrame, DataFrame]:
    accepted_units = sorted(u for u, ok in accepted.items() if ok)
    results, details = [], []
    for spec in SHOP_TABLES:
        a = annotated[spec.name]
        flags = _violation_flags(spec, accepted_units)
        broken = F.greatest(F.col("_local"), *flags.values())
        results.append(
            a.groupBy(F.col(spec.batch_col).alias("batch_id"))
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(broken, 1)).alias("violation_count"),
            )
            .select(
                "batch_id",
                F.lit(spec.name).alias("table_name"),
                "row_count",
                "violation_count",
                (F.col("violation_count") == 0).alias("accepted"),
            )
        )
        details.append(_violation_details(a, spec, flags))
    union = results[0]
    for r in results[1:]:
        union = union.unionByName(r)
    det = details[0]
    for d in details[1:]:
        det = det.unionByName(d)
    return union, det


# --- apply ---------------------------------------------------------------------------


def _units_in(spark: SparkSession, table: str, source: str) -> dict[tuple[int, int], tuple]:
    """The units of a source that a log table holds, in the order in which they apply."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({LOG_SCHEMA}) USING parquet")
    rows = spark.table(table).where(F.col("source") == source).select(*RESULT_COLUMNS).distinct().collect()
    return {(r.batch_id, _RANK[r.table_name]): tuple(r) for r in sorted(rows, key=lambda r: (r.batch_id, _RANK[r.table_name]))}


def _log_units(spark: SparkSession, table: str, source: str, units: list[tuple]) -> None:
    spark.createDataFrame([(source, *u) for u in units], LOG_SCHEMA).coalesce(1).write.insertInto(table)


def _apply(spark: SparkSession, sources: dict[str, DataFrame], namespace: str, source_tag: str, units: dict[tuple[int, int], tuple]) -> None:
    """Append the accepted units one after the other, and log each before the next.

    A stop leaves the tables as they were after some unit. Only the first unit can have been
    appended without being logged, so only there are stored keys left out.
    """
    waiting = []
    for i, ((batch, rank), unit) in enumerate(units.items()):
        spec, accepted = SHOP_TABLES[rank], unit[-1]
        waiting.append(unit)
        if accepted:
            target = f"{namespace}.{spec.name}"
            rows = sources[spec.source].where(F.col(spec.batch_col) == batch)
            if i == 0 or not any(u[-1] for u in list(units.values())[:i]):
                stored = spark.table(target).select(F.col(spec.key).alias("_have"))
                rows = rows.join(stored, F.col(spec.key) == F.col("_have"), "left_anti")
            rows.select(*spark.table(target).columns).write.insertInto(target)
        if accepted or i == len(units) - 1:
            _log_units(spark, f"{namespace}.load_log", source_tag, waiting)
            waiting = []


def load_shop_batches(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    namespace: str = "shop",
    source_tag: str = "",
    violations_path: str | None = None,
) -> DataFrame:
    """Apply the insert batches in ``sources`` (input table name to rows
    with a batch id) to the tables of ``namespace``; see the module doc.

    Units that an earlier run has applied are skipped. What that run had decided but not yet
    applied is applied first; all other units are judged against the stored rows.

    Returns one row per unit: batch_id, table_name, row_count,
    violation_count, accepted. Violations are written to ``violations_path``
    (one row per broken rule with its column and row id) when given.
    """
    log, plan = f"{namespace}.load_log", f"{namespace}.load_plan"
    done, decided = _units_in(spark, log, source_tag), _units_in(spark, plan, source_tag)
    _apply(spark, sources, namespace, source_tag, {u: r for u, r in decided.items() if u not in done})

    rows, stored = {}, {}
    for rank, spec in enumerate(SHOP_TABLES):
        known = [batch for batch, r in {**decided, **done} if r == rank]
        new = sources[spec.source].where(~F.col(spec.batch_col).isin(known)) if known else sources[spec.source]
        rows[spec.name] = _units(new, spec)
        stored[spec.name] = spark.table(f"{namespace}.{spec.name}").withColumn(UNIT, F.lit(STORED).cast("long"))
    annotated = _annotate(rows, stored)
    try:
        results, details = _unit_results(annotated, _decide(annotated))
        # One row per unit, which the driver applies in turn.
        new = {(r.batch_id, _RANK[r.table_name]): tuple(r[c] for c in RESULT_COLUMNS) for r in results.collect()}
        new = dict(sorted(new.items()))
        if violations_path:
            details.write.parquet(violations_path)
    finally:
        for frame in annotated.values():
            frame.unpersist()
    if new:
        _log_units(spark, plan, source_tag, list(new.values()))
        _apply(spark, sources, namespace, source_tag, new)
    return spark.createDataFrame(
        list({**done, **decided, **new}.values()),
        "batch_id bigint, table_name string, row_count bigint, violation_count bigint, "
        "accepted boolean",
    )


def _namespace_for(spark: SparkSession, source: str) -> str:
    """``shop``, unless it already holds batches of another source; then a
    namespace of its own for this source, so sources never mix."""
    if spark.catalog.tableExists("shop.load_log"):
        other = spark.table("shop.load_log").where(F.col("source") != source).limit(1).count()
        if other:
            return "shop_" + hashlib.sha1(source.encode()).hexdigest()[:10]
    return "shop"


def shop_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the shop insert batches under ``base_dir`` to the shop
    database, creating it if needed; one row per (batch, table) unit."""
    sources = {s.source: read_table(spark, base_dir, s.source) for s in SHOP_TABLES}
    namespace = _namespace_for(spark, base_dir)
    setup_shop_catalog(
        spark,
        {k: v.schema for k, v in sources.items()},
        namespace,
        _shop_location(spark, namespace),
    )
    return load_shop_batches(
        spark,
        sources,
        namespace,
        source_tag=base_dir,
        violations_path=new_output_dir(spark, f"{namespace}_load_violations"),
    )
