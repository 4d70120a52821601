"""The end-to-end batch job: gate, pseudonymize, score, summarize, write every table.

Each stage writes its tables and the next stage reads them back. That cuts the lineage
at every stage boundary, so a lost executor costs a re-read of the last written table,
not a re-run of the chain. A stage counts once all of its tables are written, so a job that fails
can go on after its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callguard.config import GateConfig, ScoreConfig, ScrubConfig
from callguard.operators import summaries
from callguard.operators.features import CallSchema
from callguard.operators.gate import (
    ANY_FLAG, CLEAN, QUARANTINED, flag_rows, flag_text, flagged_rules, integrity_summary, rule_columns, write_gated,
)
from callguard.operators.privacy import scrub_pii
from callguard.plans.report import report_table
from callguard.plans.scoring import score_clean
from callguard.sources.columns import resolve_crt_column
from callguard.sources.sinks import summary_record, write_csv, write_dropped_columns, write_json_summary
from callguard.sources.stored import StoredTables

# Tables that the job writes, by stage.
GATE_TABLES = ("calls_clean", "calls_quarantine", "integrity_flags")
SCORE_TABLES = ("calls_scrubbed", "calls_scored_cleaned")
SUMMARY_TABLES = ("rep_summary", "ivr_summary", "customer_repeat_summary", "report_table")
# Copies of calls whose verdict was open at first. Nothing reads them later.
OPEN_CALLS = "calls_open"
RUN_TABLES = GATE_TABLES + SCORE_TABLES + SUMMARY_TABLES


class RunOutputs:
    """The tables of a run below ``out_dir``, as their latest version has them.

    ``tables`` names the folders of those written as CSV, and that of the gate's summary record.
    """

    def __init__(self, spark: SparkSession, out_dir: str, gate: GateConfig = GateConfig()):
        self.store, self.gate = StoredTables(spark, out_dir), gate
        self.out_dir = self.store.root
        self.tables = {"integrity_summary": f"{self.out_dir}/integrity_summary"}

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """One of ``RUN_TABLES``."""
        table = self.store.read(name)
        if name not in ("calls_clean", "calls_quarantine"):
            return table
        texts = map(flag_text, self.gate.binary_columns) if name == "calls_clean" else ()
        return table.drop(*flagged_rules(table, self.gate), ANY_FLAG, *texts)

    def read_flagged(self, spark: SparkSession) -> DataFrame:
        """Every row with its typed values and each rule's verdict, as the gate wrote it."""
        return self.store.read("calls_clean").unionByName(self.store.read("calls_quarantine"))

    def write(self, **tables: DataFrame) -> None:
        """Write whole tables, which count all at once."""
        self.store.commit(*[self.store.write(name, df) for name, df in tables.items()])

    def has(self, tables: tuple[str, ...]) -> bool:
        return all(name in self.store for name in tables)


def run_gate(spark: SparkSession, raw: DataFrame, out_dir: str, gate: GateConfig = GateConfig(),
             input_files: list[str] | None = None) -> RunOutputs:
    """Judge every row of ``raw`` and write what the gate leaves below ``out_dir``.

    That is ``calls_clean``, ``calls_quarantine`` (with the original text of the outcome flags), the
    verdicts on quarantined rows as ``integrity_flags``, and ``integrity_summary``, one nested JSON
    record. It names ``input_files``, by default the files that Spark reads for ``raw``. A rerun replaces
    the tables and takes out those of later stages.
    """
    out = RunOutputs(spark, out_dir, gate)
    out.store.drop(*RUN_TABLES)
    folder = out.store.new_folder("calls")
    repeated = write_gated(raw, gate, folder)
    calls = {"calls_clean": out.store.parts_in(f"{folder}/gate_state={CLEAN}"),
             "calls_quarantine": out.store.parts_in(f"{folder}/gate_state={QUARANTINED}"),
             OPEN_CALLS: out.store.parts_in(f"{folder}/gate_state=open")}
    out.store.schemas |= dict.fromkeys(calls, flag_rows(raw, gate, dup_strategy="none").schema)
    keep = [c for c in (gate.order_col, gate.unique_key) if c in raw.columns]
    reasons = out.store.changed(calls, "calls_quarantine").select(*keep, *rule_columns(raw.columns, gate), ANY_FLAG)
    out.store.commit(calls, out.store.write("integrity_flags", reasons))
    record = summary_record(
        integrity_summary(out.read_flagged(spark), raw, gate, repeated), gate,
        files=sorted(raw.inputFiles()) if input_files is None else input_files,
        crt_column=resolve_crt_column(raw.columns), outputs=[f"{out.out_dir}/{name}" for name in RUN_TABLES])
    write_json_summary(record, out.tables["integrity_summary"])
    return out


def run_job(spark: SparkSession, raw: DataFrame, out_dir: str, salt: str | None,
            gate: GateConfig = GateConfig(), score: ScoreConfig = ScoreConfig(),
            scrub: ScrubConfig | None = None, fmt: str = "parquet",
            input_files: list[str] | None = None, resume: bool = False) -> RunOutputs:
    """Run the whole job on ``raw`` and write its tables below ``out_dir``.

    Refuses to run without a salt, before reading anything. Tables are stored as Parquet; with
    ``fmt="csv"`` each is also written as CSV with a header. The gate summary is one JSON record in
    ``integrity_summary``, and the names of the columns that the scrub dropped are another in
    ``dropped_columns``. A rerun replaces the tables. With ``resume`` it keeps those of stages that an
    earlier, failed run on the same input has finished.
    """
    if scrub is None:
        if not salt:
            raise ValueError("a non-empty salt is required to pseudonymize identifiers")
        scrub = ScrubConfig(salt=salt)
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown format {fmt!r}")
    schema = CallSchema.of(raw.columns)

    out = RunOutputs(spark, out_dir, gate)
    if not (resume and out.has(GATE_TABLES)):
        out = run_gate(spark, raw, out_dir, gate, input_files)

    if not (resume and out.has(SCORE_TABLES)):
        clean = out.read(spark, "calls_clean")
        scrubbed, dropped = scrub_pii(clean, scrub)
        write_dropped_columns(spark, dropped, f"{out.out_dir}/dropped_columns")
        scored = score_clean(clean, schema, scrub, score, gate, written=False)
        out.write(calls_scrubbed=scrubbed, calls_scored_cleaned=scored.calls)

    if not (resume and out.has(SUMMARY_TABLES)):
        out.write(**summary_tables(out.read(spark, "calls_scored_cleaned"), schema.has_crt, score))

    if fmt == "csv":
        for name in RUN_TABLES:
            out.tables[name] = f"{out.out_dir}/csv/{name}"
            write_csv(out.read(spark, name), out.tables[name])
    return out


def summary_tables(calls: DataFrame, has_crt: bool, score: ScoreConfig = ScoreConfig()) -> dict[str, DataFrame]:
    """Everything that the job derives from the stored scored calls, by table name."""
    return {
        "rep_summary": summaries.rep_summary(calls, has_crt, score),
        "ivr_summary": summaries.ivr_summary(calls, has_crt, score),
        "customer_repeat_summary": summaries.customer_summary(calls),
        "report_table": report_table(calls, has_crt, score),
    }
