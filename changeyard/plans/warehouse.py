"""The scheduled warehouse refresh: stage, extend histories, load the fact, rebuild marts.

One refresh at run time R:

1. stage customers, accounts and transactions as of R;
2. apply one SCD2 step to the customer and account histories;
3. load the transaction fact incrementally (high-water mark, enrich, upsert);
4. rebuild both marts from the new histories.

A run writes only what it changes in the histories and the fact: the versions it
opens and the transactions it takes, marked if they replace earlier rows.  Readers derive
the rest.  Marts are written in full.  The run is logged only after all five
tables are complete, so a refresh is atomic for readers and a series that stops
resumes from its last logged run.  Refreshing again at the same time changes
no table.  Row counts are gathered with ``Observation`` metrics while the
tables are written, so they cost no extra pass.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.time import as_datetime, daily_runs, instant_literal, ntz_literal
from changeyard.operators import cdc, facts, marts, scd2, staging
from changeyard.plans.common import FIRST_RUN, LAST_RUN, captured_names
from changeyard.schemas import ACCOUNT_CHECKS, ACCOUNTS, CUSTOMER_CHECKS, CUSTOMERS, SPECS
from changeyard.session import checkpoint_root, join, new_workspace
from changeyard.sources import tables as source_tables
from changeyard.sources.store import CODEC, RunLog, TableStore

# Layout version of the warehouse folders; part of the shared folder name so a
# library change in table layout never reuses tables written by another layout.
LAYOUT = "v6"

HISTORIES = {
    "customer_history": (CUSTOMERS, "customer_id"),
    "account_history": (ACCOUNTS, "account_id"),
}
WAREHOUSE_TABLES = ["customer_history", "account_history", "transaction_fact", "customer_mart", "account_mart"]


def write_observed(store: TableStore, name: str, df: DataFrame, seq: int, metrics: list) -> tuple[str, dict]:
    """Write a table version and return its folder with metrics gathered during the write."""
    obs = Observation(f"{name}_{seq}")
    path = store.write(name, df.observe(obs, *metrics), seq)
    return path, obs.get


class Warehouse:
    """The five warehouse tables over per-table version inputs, refreshed run by run."""

    def __init__(self, spark: SparkSession, root: str, inputs: dict[str, DataFrame],
                 checks: dict[str, list[str]] | None = None):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.inputs = inputs
        self.checks = checks or {"customers": list(CUSTOMER_CHECKS), "accounts": list(ACCOUNT_CHECKS)}
        self.staged_runs: dict[str, DataFrame] = {}

    def staged(self, name: str, as_of) -> DataFrame:
        """Full staging of a table as of ``as_of``."""
        return staging.stage(self.inputs[name], SPECS[name], as_of)

    def arrived_keys(self, name: str, since, until) -> DataFrame:
        """Ids with a version whose message reached the broker in [since, until).

        The inputs are partitioned by arrival date, so only the dates of the
        window are read.  Ids are de-duplicated map-side first: a hot key (the
        clearing account updates all day) would otherwise flood one task of a
        semi join that is too large to broadcast.
        """
        v = self.inputs[name]
        since, until = as_datetime(since), as_datetime(until)
        window = (F.col("date").between(F.lit(since.date()), F.lit(until.date()))
                  & (F.col("_ts") >= instant_literal(since)) & (F.col("_ts") < instant_literal(until)))
        return v.filter(window).select(SPECS[name].key).distinct()

    def stage_runs(self, plan: list[tuple[int, dt.datetime]], last: dict | None) -> None:
        """Stage every table for all runs of ``plan`` (numbers and times), which follow the run ``last``.

        One pass per table finds what each run stages anew, stored by run, so a
        series reads and shuffles the versions once and not once a run.  After an
        earlier run only keys with new versions are staged, except accounts,
        which any transaction may refer to.
        """
        follows = last is not None and plan[0][1] > last["as_of"]
        runs = [(last["seq"], last["as_of"]), *plan] if follows else plan
        folder = join(self.store.root, "staged", f"{plan[0][0]:06d}-{uuid.uuid4().hex[:8]}")

        def stage(name: str) -> DataFrame:
            versions, spec = self.inputs[name], SPECS[name]
            if follows and name != ACCOUNTS.name:
                arrived = self.arrived_keys(name, last["as_of"], plan[-1][1])
                versions = versions.join(arrived, spec.key, "left_semi")
            rows = staging.stage_runs(versions, spec, runs)
            rows.write.partitionBy("_run").parquet(join(folder, name), compression=CODEC)
            return self.spark.read.schema(rows.schema).parquet(join(folder, name))

        with ThreadPoolExecutor(max_workers=len(SPECS)) as pool:
            self.staged_runs = dict(zip(SPECS, pool.map(stage, SPECS)))

    def staged_anew(self, name: str, seq: int, as_of, follows: bool) -> DataFrame:
        """Staged rows of the keys that got a version since the run before ``seq``; of all keys in a first run."""
        rows = self.staged_runs[name].filter(F.col("_run") == seq)
        if follows:
            rows = rows.filter(F.col(SPECS[name].staged_key).isNotNull())
        return rows.select(*SPECS[name].staged_columns, ntz_literal(as_of).alias("load_timestamp"), "_run_before")

    # -- the chains of a refresh -------------------------------------------
    # Each takes the state its previous run left (table folders, statistics
    # and run time, or None before the first run) and returns the tables and
    # statistics of this run.

    def history_chain(self, name: str, state: dict | None, as_of: dt.datetime, seq: int) -> tuple[dict, dict]:
        """One SCD2 step of a history.  Only the versions that the run opens are written.

        Only keys whose versions arrived since the previous run can change
        their staged row, so a run compares just those keys with the history;
        keys left out of the step stay as they are, which is what an unchanged key
        does.  The first run, or a run not after the previous one, takes
        everything.
        """
        spec, key = HISTORIES[name]
        parts, stats = (state["tables"].get(name, []), state["stats"]) if state else ([], {})
        follows = bool(parts) and as_of > state["as_of"]
        staged = self.staged_anew(spec.name, seq, as_of, follows).drop("_run_before")
        opened = scd2.opened_versions(self.store.read_parts(parts), staged, key, self.checks[spec.name], as_of,
                                      staged.select(key) if follows else None)
        obs = Observation(f"{name}_{seq}")
        opened = opened.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("change") == "new").alias("new"))
        parts = self.store.add_part(name, parts, opened.drop("change"), seq)
        return ({name: parts}, {f"{name}_rows": stats.get(f"{name}_rows", 0) + obs.get["rows"],
                                f"{name}_open": stats.get(f"{name}_open", 0) + obs.get["new"]})

    def mart_chain(self, mart_name: str, name: str, build_mart, state: dict | None, as_of: dt.datetime, seq: int,
                   history: dict) -> tuple[dict, dict]:
        """Replace a mart after the same run's step of its history, whose tables are ``history``.

        The mart follows from its last state and the versions that the run opened.
        """
        key, parts = HISTORIES[name][1], history[name]
        last = state["tables"].get(mart_name) if state else None
        if last and as_of > state["as_of"]:
            opened = self.spark.read.schema(self.store.read_parts(parts).schema).parquet(self.store.table_path(name, seq))
            added = build_mart(opened.withColumn("valid_to", F.lit(None).cast("timestamp_ntz")))
            mart = marts.after_run(self.spark.read.schema(added.schema).parquet(last), added, key, as_of)
        else:
            mart = build_mart(scd2.with_validity(self.store.read_parts(parts), key))
        path, found = write_observed(self.store, mart_name, mart, seq, [F.count(F.lit(1)).alias("rows")])
        return {mart_name: path}, {f"{mart_name}_rows": found["rows"]}

    def fact_chain(self, state: dict | None, as_of: dt.datetime, seq: int) -> tuple[dict, dict]:
        """One incremental load of the transaction fact.

        A transaction's staged row changes only when a new version arrives,
        and the mark only rises, so a transaction not taken (or already taken)
        by the previous run can only be taken now if a version of it arrived
        since.  Just those transactions are read, and only those that an earlier
        run staged are looked up in the fact.  An absent or empty fact is a first run and takes
        everything; a run not after the previous one looks at everything.
        """
        stats = state["stats"] if state else {}
        parts = state["tables"].get("transaction_fact", []) if state else []
        follows = bool(parts) and as_of > state["as_of"]
        first_run = not stats.get("transaction_fact_rows")
        mark = stats.get("transaction_fact_mark")
        mark = as_datetime(mark) if isinstance(mark, str) else mark
        taken = facts.newer_than(self.staged_anew("transactions", seq, as_of, follows and not first_run), mark, first_run)
        taken = facts.mark_replacements(taken, self.store.read_parts(parts), "transaction_id", seq,
                                        F.col("_run_before") if follows else None)
        accounts = self.staged_runs["accounts"].filter(
            (F.col("_run") <= seq) & (F.col("_run_until").isNull() | (F.col("_run_until") > seq)))
        delta = facts.enrich_transactions(taken.drop("_run_before"), accounts, as_of)
        obs = Observation(f"transaction_fact_{seq}")
        delta = delta.observe(obs, F.count_if(~F.col("_replaces")).alias("added"), F.max("transaction_time").alias("mark"))
        parts = self.store.add_part("transaction_fact", parts, delta, seq)
        return ({"transaction_fact": parts},
                {"transaction_fact_rows": (stats.get("transaction_fact_rows") or 0) + obs.get["added"],
                 "transaction_fact_mark": max((t for t in (mark, obs.get["mark"]) if t), default=None),
                 "transaction_fact_mark_before": mark})

    def chains(self) -> dict:
        """The step of each chain and, if it needs the tables of another chain's step in the same run, that chain."""
        return {
            "customers": (partial(self.history_chain, "customer_history"), None),
            "accounts": (partial(self.history_chain, "account_history"), None),
            "fact": (self.fact_chain, None),
            "customer mart": (partial(self.mart_chain, "customer_mart", "customer_history", marts.customer_mart), "customers"),
            "account mart": (partial(self.mart_chain, "account_mart", "account_history", marts.account_mart), "accounts"),
        }

    def refresh(self, as_of) -> dict:
        """One refresh at ``as_of``, building on the last logged run."""
        prev = self.store.last_run()
        return self.run_chains([((prev["seq"] + 1) if prev else 1, as_datetime(as_of))], prev)

    def run_series(self, run_times: list[dt.datetime]) -> list[dict]:
        """Refresh at each time in order, skipping runs already logged (resume after a stop)."""
        prev = self.store.last_run()
        done = {r["as_of"] for r in self.store.runs()}
        last = max(done) if done else None
        pending = [t for t in map(as_datetime, run_times) if t not in done and (last is None or t > last)]
        if pending:
            self.run_chains(list(enumerate(pending, (prev["seq"] + 1) if prev else 1)), prev)
        return self.store.runs()

    def run_chains(self, plan: list[tuple[int, dt.datetime]], prev: dict | None) -> dict:
        """Refresh for all runs of ``plan`` (numbers and times), which follow the run ``prev``; the last run's entry.

        The chains are pipelined: each moves on to the next run as soon
        as its own previous run is written, so a history goes on while its mart
        is replaced, and run k is logged once all chains
        have written it.  Readers therefore only ever see complete runs, and a
        stop loses at most the runs not yet logged.
        """
        self.stage_runs(plan, prev)
        results = {name: {} for name in self.chains()}
        errors = []
        cond = threading.Condition()

        def worker(name, step, needed):
            state = prev
            for seq, t in plan:
                with cond:
                    cond.wait_for(lambda: errors or not needed or seq in results[needed])
                if errors:
                    return
                try:
                    tables, stats = step(state, t, seq, *([results[needed][seq][0]] if needed else []))
                except Exception as exc:
                    with cond:
                        errors.append(exc)
                        cond.notify_all()
                    return
                state = {"tables": tables, "stats": stats, "as_of": t}
                with cond:
                    results[name][seq] = (tables, stats)
                    cond.notify_all()

        threads = [threading.Thread(target=worker, args=(n, *chain), daemon=True) for n, chain in self.chains().items()]
        for th in threads:
            th.start()
        try:
            for seq, t in plan:
                with cond:
                    cond.wait_for(lambda: errors or all(seq in r for r in results.values()))
                    if errors:
                        raise errors[0]
                    tables, stats = {}, {}
                    for r in results.values():
                        tables.update(r[seq][0])
                        stats.update(r[seq][1])
                self.store.log_run(seq, t, tables, stats)
        finally:
            for th in threads:
                th.join()
        return {"seq": seq, "as_of": t, "tables": tables, "stats": stats}

    def table(self, name: str, as_of=None) -> DataFrame:
        """A warehouse table after the last run at or before ``as_of`` (default: the last run)."""
        run = self.store.last_run() if as_of is None else self.store.run_at(as_datetime(as_of))
        stored = run["tables"].get(name) if run else None
        if not stored:
            raise LookupError(f"{name} has not been written by any run up to {as_of}")
        if name in HISTORIES:
            return scd2.with_validity(self.store.read_parts(stored), HISTORIES[name][1])
        if name == "transaction_fact":
            return facts.live_rows(self.store.read_parts(stored), "transaction_id")
        return self.store.read_path(stored)


def version_inputs(spark: SparkSession, base: str, root: str) -> dict[str, DataFrame]:
    """Per-table versions (extract rows and captured images), each decoded once and written under ``root``.

    All tables are written by one job partitioned by ``table_name`` and
    arrival ``date``, so the change log is parsed once and a run's arrival
    window reads only its dates; writing cuts the lineage of the decode and
    every later run reads typed columns instead of JSON.  Files that the log
    gained since are decoded on their own and appended.
    """
    path = join(root, "versions")
    done = RunLog(spark, join(root, "_inputs"))
    written = {e["batch"] for e in done.entries()}
    specs = list(SPECS.values())
    for batch in source_batches(spark, root) or [{"seq": 0, "files": None}]:
        if batch["seq"] in written:
            continue
        log = spark.read.parquet(*batch["files"]) if batch["files"] else source_tables.change_log(spark, base)
        versions = cdc.all_image_rows(cdc.delivered_messages(log, captured_names(spark, base)), specs)
        for s in specs if not written else []:
            rows = cdc.extract_rows(source_tables.extract(spark, base, s), s)
            versions = versions.unionByName(rows.withColumn("table_name", F.lit(s.name)), allowMissingColumns=True)
        # A stop before the entry below repeats the batch.  Repeated versions do not change what is staged.
        versions.hint("rebalance", "table_name", "date").write.mode("append" if written else "overwrite") \
            .partitionBy("table_name", "date").parquet(path, compression=CODEC)
        done.append(f"versions-{batch['seq']:08d}", {"path": path, "batch": batch["seq"]})
        written.add(batch["seq"])
    stored = spark.read.parquet(path)
    return {name: stored.filter(F.col("table_name") == name).select(*s.landing_columns, "_lsn", "_ts", "date")
            for name, s in SPECS.items()}


def source_batches(spark: SparkSession, root: str) -> list[dict]:
    """The batches of change-log files that belong to the warehouse at ``root``, oldest first."""
    home, name = root.rsplit("/", 1)
    return sorted((e for e in RunLog(spark, join(home, "_sources")).entries() if e["warehouse"] == name), key=lambda e: e["seq"])


def warehouse_root(spark: SparkSession, base: str, fresh: bool = False) -> str:
    """Folder of the warehouse built from the source tables at ``base``.

    Unchanged sources map to the same folder, so a series that stopped resumes
    where it left off and later jobs read the tables it wrote.  So does a change
    log that gained files, if their messages reached the broker after the last
    run: the next runs take them in.  Any other change of the sources would
    alter runs of the past and leads to a new warehouse.
    """
    if fresh:
        return new_workspace(spark, "warehouse")
    home = join(checkpoint_root(spark), "changeyard",
                f"warehouse-{LAYOUT}-{hashlib.sha1(base.rstrip('/').encode()).hexdigest()[:12]}")
    log = RunLog(spark, join(home, "_sources"))
    batches = sorted(log.entries(), key=lambda e: e["seq"])
    others = source_tables.source_state(spark, base, ["capture_tables", *[s.extract for s in SPECS.values()]])
    files = {f"{r[0]} {r[1]} {r[2]}": r[0] for r in source_tables.stored_files(spark, base, "change_log").collect()}
    name, new = "w0001", files
    if batches:
        name = batches[-1]["warehouse"]
        known = {s: f for e in batches if e["warehouse"] == name for s, f in zip(e["states"], e["files"])}
        gained = {s: f for s, f in files.items() if s not in known}
        grown = others == batches[-1]["others"] and known.keys() <= files.keys()
        if grown and not gained:
            return join(home, name)
        if grown and arrived_later(spark, base, join(home, name), list(known.values()), list(gained.values())):
            new = gained
        else:
            name = f"w{int(name[1:]) + 1:04d}"
    seq = len(batches) + 1
    log.append(f"{seq:08d}", {"seq": seq, "warehouse": name, "others": others, "states": list(new), "files": list(new.values())})
    return join(home, name)


def arrived_later(spark: SparkSession, base: str, root: str, known: list[str], gained: list[str]) -> bool:
    """Whether all captured messages in the ``gained`` files reached the broker after the last run at ``root``.

    Messages delivered again do not count: the ``known`` files hold them.
    """
    last = TableStore(spark, root).last_run()
    if not last:
        return False
    log = cdc.route(spark.read.parquet(*gained), captured_names(spark, base))
    early = log.filter(F.col("timestamp") < instant_literal(last["as_of"])).select(*cdc.MESSAGE_ID).distinct()
    again = spark.read.parquet(*known).select(*cdc.MESSAGE_ID).join(early, cdc.MESSAGE_ID, "left_semi").distinct()
    return early.count() == again.count()


def open_warehouse(spark: SparkSession, base: str, fresh: bool = False, root: str | None = None) -> Warehouse:
    """The warehouse for the source tables at ``base``, with its version inputs written once."""
    root = root or warehouse_root(spark, base, fresh)
    settings = source_tables.capture_settings(spark, base)
    checks = {name: source_tables.check_columns(settings, name) or list(default)
              for name, default in (("customers", CUSTOMER_CHECKS), ("accounts", ACCOUNT_CHECKS))}
    return Warehouse(spark, root, version_inputs(spark, base, root), checks)


_build_locks: dict[str, threading.Lock] = {}
_build_locks_guard = threading.Lock()


def built_warehouse(spark: SparkSession, base: str, last_run=LAST_RUN, first_run=FIRST_RUN,
                    fresh: bool = False) -> Warehouse:
    """The warehouse after the daily runs from ``first_run`` through ``last_run``.

    Jobs of one process that need the same warehouse build it one at a time;
    the later ones find the runs logged and only read.
    """
    root = warehouse_root(spark, base, fresh)
    with _build_locks_guard:
        lock = _build_locks.setdefault(root, threading.Lock())
    with lock:
        wh = open_warehouse(spark, base, root=root)
        wh.run_series(daily_runs(first_run, last_run))
    return wh
