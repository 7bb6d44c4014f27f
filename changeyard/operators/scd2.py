"""Type-2 slowly changing dimension history, one step per scheduled run.

Rules, for a run at time R over staged rows S (one per key):

1. a key with no open row opens a row ``[R, NULL)``;
2. if any check column differs from the open row (NULL-safe, exact), the
   open row is closed at R and S's row opens at R;
3. otherwise nothing changes, so unchecked columns keep their old values;
4. keys missing from S stay open, and closed rows never change.

Periods are half-open and use run time.  Several changes between two runs
collapse into one version.  Rerunning at the same R changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeyard.functions.time import as_datetime, ntz_literal, parse_iso_utc, utc_wall_time
from changeyard.operators.staging import typed
from changeyard.operators.windows import carry_forward_by_key


def detect_changes(history: DataFrame | None, staged: DataFrame, key: str, check_cols: list[str]) -> DataFrame:
    """Staged rows with ``change`` = new, changed or unchanged against the open history row."""
    if history is None:
        return staged.withColumn("change", F.lit("new"))
    open_rows = history.filter(F.col("valid_to").isNull()).select(
        F.col(key), *[F.col(c).alias(f"_open_{c}") for c in check_cols], F.lit(True).alias("_has_open"))
    joined = staged.join(open_rows, key, "left")
    differs = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.col(f"_open_{c}")) for c in check_cols], F.lit(False))
    change = (F.when(F.col("_has_open").isNull(), F.lit("new"))
              .when(differs, F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return joined.select(*staged.columns, change.alias("change"))


def version_id(key: str) -> F.Column:
    """A stable id per version: md5 of the key and its valid_from."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), F.col("valid_from").cast("string")))


def scd2_step(history: DataFrame | None, staged: DataFrame, key: str, check_cols: list[str], as_of,
              check_unique: bool = False) -> DataFrame:
    """The history after one run at ``as_of``.

    The source must hold one row per key; ``check_unique=True`` verifies it
    first (one aggregation) and raises otherwise.
    """
    if check_unique:
        require_one_row_per_key(staged, key)
    if staged.select(key).schema[0].dataType.simpleString() not in ("string", "bigint", "int"):
        raise TypeError("SCD2 keys must be strings or integers")
    run_time = ntz_literal(as_of)
    labeled = detect_changes(history, staged, key, check_cols)
    opened = (labeled.filter(F.col("change").isin("new", "changed"))
              .drop("change")
              .withColumn("valid_from", run_time)
              .withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
              .withColumn("scd_id", version_id(key))
              .withColumn("updated_at", run_time))
    if history is None:
        return opened
    closing = labeled.filter(F.col("change") == "changed").select(key, F.lit(True).alias("_close"))
    closed = (history.join(closing, key, "left")
              .withColumn("valid_to", F.when(F.col("_close") & F.col("valid_to").isNull(), run_time)
                          .otherwise(F.col("valid_to")))
              .drop("_close"))
    return closed.select(*history.columns).unionByName(opened.select(*history.columns))


def opened_versions(openings: DataFrame | None, staged: DataFrame, key: str, check_cols: list[str], as_of,
                    keys: DataFrame | None = None) -> DataFrame:
    """The versions that a run at ``as_of`` opens, each with ``change`` = new or changed.

    ``openings`` are the versions opened by earlier runs; the latest of a key is
    its open one.  Opening a version closes the one before, so this is all that
    a run has to store.  ``keys`` may name the only keys that ``staged`` can hold.
    """
    if openings is None:
        labeled = staged.withColumn("change", F.lit("new"))
    else:
        if keys is not None:
            openings = openings.join(keys, key, "left_semi")
        current = openings.groupBy(key).agg(F.max_by(F.struct(*check_cols), "valid_from").alias("_open"))
        differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_open.{c}")) for c in check_cols], F.lit(False))
        change = F.when(F.col("_open").isNull(), F.lit("new")).when(differs, F.lit("changed"))
        labeled = staged.join(current, key, "left").select(*staged.columns, change.alias("change")).filter("change IS NOT NULL")
    run_time = ntz_literal(as_of)
    return (labeled.withColumn("valid_from", run_time).withColumn("scd_id", version_id(key))
            .withColumn("updated_at", run_time))


def with_validity(openings: DataFrame, key: str) -> DataFrame:
    """The history behind all opened versions: each is valid until the next one of its key opens."""
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    columns = [c for c in openings.columns if c not in ("scd_id", "updated_at")]
    return openings.select(*columns, following.alias("valid_to"), "scd_id", "updated_at")


def require_one_row_per_key(staged: DataFrame, key: str) -> None:
    """Raise when the source of a history step has a key twice."""
    dup = staged.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"history source has key {dup[0][key]!r} more than once")


def history_as_of(history: DataFrame, instant, columns: list[str]) -> DataFrame:
    """The version of each key in force at ``instant``: valid_from <= t < valid_to (open-ended)."""
    t = ntz_literal(instant)
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))) \
        .select(*columns, "valid_from")


def value_at_time(history: DataFrame, events: DataFrame, key: str, event_key: str, time_col: str, value: str,
                  out_col: str) -> DataFrame:
    """Add ``out_col``: ``value`` of the version in force at each event's time.

    An as-of join without pairs: versions and events are merged in time order
    per key, and the last version seen is carried forward, also when its value
    is NULL.  An event before every version takes the first one.  Without a
    time, a key or a version the result is NULL.  Events keep all their columns.
    """
    row = F.struct(*events.columns)
    timed = F.col(time_col).isNotNull() & F.col(event_key).isNotNull()
    asked = events.filter(timed).select(F.col(event_key).alias("_key"), F.col(time_col).alias("_t"), F.lit(1).alias("_kind"),
                                        row.alias("_event"))
    versions = history.select(F.col(key).alias("_key"), F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"),
                              F.struct(F.col(value).alias("value")).alias("_version"))
    merged = carry_forward_by_key(versions.unionByName(asked, allowMissingColumns=True), ["_key"], ["_t", "_kind"],
                                  "_version", "_in_force").filter("_kind = 1")
    first = history.groupBy(F.col(key).alias("_key")).agg(F.min_by(value, "valid_from").alias("_first"))
    known = F.when(F.col("_in_force").isNotNull(), F.col("_in_force.value")).otherwise(F.col("_first"))
    found = merged.join(first, "_key", "left").select("_event.*", known.alias(out_col))
    return found.unionByName(events.filter(~timed), allowMissingColumns=True)


def backfill(versions: DataFrame, spec, check_cols: list[str], run_times: list) -> DataFrame:
    """The history a run-by-run series at ``run_times`` would build, computed in one pass.

    ``versions`` are a table's versions in landing form with ``_ts`` (NULL
    for extract rows).  Each version becomes visible at the first run after
    its arrival; per key and run the best arriving version is kept by a
    map-side combined aggregation (a hot key shrinks to one row per run),
    the best so far is carried across runs, and a version opens wherever the
    check columns of consecutive staged rows differ.  Equivalent to applying
    ``scd2_step`` at every run, so long backfills need one job instead of
    one job chain per run.
    """
    runs = sorted(run_times)
    run_array = F.array(*[ntz_literal(r) for r in runs])
    arrived = utc_wall_time(F.col("_ts"))
    first_visible = F.when(F.col("_ts").isNull(), ntz_literal(runs[0])).otherwise(
        F.array_min(F.filter(run_array, lambda r: r > arrived)))
    v = versions.withColumn("_created", parse_iso_utc(F.col("created_at"))).withColumn("_run", first_visible) \
        .filter(F.col("_run").isNotNull())
    rank = F.struct(F.col("_created").isNull().alias("_n"), F.col("_created").alias("_c"),
                    F.col("_lsn").alias("_l"), *[F.col(c).alias(f"_t_{c}") for c in spec.tie_breaks])
    payload = [c for c in v.columns if c not in ("_run",)]
    best = v.groupBy(spec.key, "_run").agg(F.max(F.struct(rank.alias("_rank"), F.struct(*payload).alias("_row")))
                                           .alias("_best"))
    so_far = Window.partitionBy(spec.key).orderBy("_run").rowsBetween(Window.unboundedPreceding, 0)
    staged_rows = best.withColumn("_best", F.max("_best").over(so_far)).select("_run", "_best._row.*")
    staged = typed(staged_rows, spec, runs[0]).withColumn("load_timestamp", F.col("_run")).drop("_run")
    key = spec.staged_key
    by_run = Window.partitionBy(key).orderBy("load_timestamp")
    changed = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.lag(c).over(by_run)) for c in check_cols], F.lit(False))
    opened = (staged.withColumn("_open", F.lag(F.lit(1)).over(by_run).isNull() | changed)
              .filter(F.col("_open")).drop("_open"))
    history = (opened.withColumn("valid_from", F.col("load_timestamp"))
               .withColumn("valid_to", F.lead("load_timestamp").over(by_run))
               .withColumn("scd_id", version_id(key))
               .withColumn("updated_at", F.col("valid_from")))
    return history


def end_of_day_snapshot(history: DataFrame, key: str, columns: list[str], first_day, last_day) -> DataFrame:
    """One row per key and day from ``first_day`` to ``last_day``: the version in force at the day's end.

    A version covers the end of every day from the date of ``valid_from``
    through the day before the date of ``valid_to`` (open versions through
    ``last_day``).  Versions of a key do not overlap, so each key and day gets
    at most one row; days before a key's first version have none.
    """
    first, last = F.lit(as_datetime(first_day).date()), F.lit(as_datetime(last_day).date())
    start = F.greatest(F.col("valid_from").cast("date"), first)
    end = F.least(F.coalesce(F.date_sub(F.col("valid_to").cast("date"), 1), last), last)
    days = F.when(start <= end, F.sequence(start, end))
    return history.select(key, *columns, F.explode(days).alias("day"))
