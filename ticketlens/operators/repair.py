"""Gender repair of registration forms: candidates, payloads, write-back and its ledger.

Some tickets carry a form gender that is missing or contradicts the product
(a women's race ticket with gender Male).  Candidates are found per event and
day, payloads keep every other form answer, the write-back records one
outcome per attempt in an append-only log, and the ledger reads the log.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.classify import ticket_category
from ticketlens.functions.text import is_blank
from ticketlens.rules import DEFAULT_RULES, Rules


def _candidates(enriched: DataFrame, day: str, rules: Rules) -> DataFrame:
    name = F.col("ticket_name")
    base = F.lower(F.substring_index(name, " | ", 1))
    determined = (F.when(base.rlike(r"\b(women|woman)\b"), F.lit("Female"))
                  .when(base.rlike(r"\b(men|man)\b"), F.lit("Male")))
    current = F.try_element_at(F.col("form"), F.lit("gender"))
    rows = enriched.where(name.startswith(rules.brand) & F.lower(name).contains(day.lower())
                          & ticket_category(name, rules).isin(*rules.athlete_categories))
    return rows.select("region_schema", "id", "ticket_name", current.alias("current_gender"),
                       determined.alias("determined_gender"), "form")


def gender_repair_candidates(enriched: DataFrame, day: str = "Saturday", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Athlete tickets of the day whose form gender is missing or differs from the product's gender."""
    c = _candidates(enriched, day, rules)
    needs = F.col("current_gender").isNull() | ~F.col("current_gender").eqNullSafe(F.col("determined_gender"))
    return c.select("region_schema", "id", "ticket_name", "current_gender", "determined_gender",
                    needs.alias("needs_update"), "form")


def repair_payloads(candidates: DataFrame) -> DataFrame:
    """Corrected form for each ticket that needs a fix and has an implied gender.

    Only the gender entry changes; every other key and value is kept.
    """
    rows = candidates.where(F.col("needs_update") & F.col("determined_gender").isNotNull())
    form = F.coalesce(F.col("form"), F.create_map().cast("map<string,string>"))
    updated = F.map_concat(F.map_filter(form, lambda k, v: k != "gender"),
                           F.create_map(F.lit("gender"), F.col("determined_gender")))
    return rows.select("region_schema", F.col("id").alias("ticket_id"), "ticket_name", "current_gender",
                       "determined_gender", F.col("form").alias("original_extra_fields"),
                       updated.alias("updated_extra_fields"))


FORM = T.MapType(T.StringType(), T.StringType())
PAYLOAD_FILE = T.StructType([
    T.StructField("region_schema", T.StringType()),
    T.StructField("ticket_id", T.StringType()),
    T.StructField("ticket_name", T.StringType()),
    T.StructField("current_gender", T.StringType()),
    T.StructField("determined_gender", T.StringType()),
    T.StructField("original_extra_fields", FORM),
    T.StructField("updated_extra_fields", FORM),
    T.StructField("update_data", T.StructType([T.StructField("extraFields", FORM)])),
    T.StructField("_corrupt_record", T.StringType()),
])


def write_payloads(payloads: DataFrame, path: str) -> None:
    """Save payloads as JSON lines for review; ``update_data`` is the body the service expects."""
    (payloads.withColumn("update_data", F.struct(F.col("updated_extra_fields").alias("extraFields")))
     .write.mode("errorifexists").json(path))


def read_payloads(spark, path: str) -> DataFrame:
    """Load reviewed payload files with the declared schema; unreadable lines keep their text."""
    return (spark.read.schema(PAYLOAD_FILE).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))


def payload_fault() -> Column:
    """Why a reviewed payload cannot be sent; null for a valid one."""
    return (F.when(F.col("_corrupt_record").isNotNull(), F.lit("malformed"))
            .when(is_blank("ticket_id"), F.lit("missing_ticket_id"))
            .when(F.col("update_data").isNull(), F.lit("missing_update_data"))
            .when(F.col("update_data.extraFields").isNull(), F.lit("missing_extra_fields")))


def payload_validation(payloads: DataFrame) -> DataFrame:
    """Each payload with ``valid`` and the first failing ``reason``."""
    reason = payload_fault()
    return payloads.select("region_schema", "ticket_id", "determined_gender", "update_data",
                           reason.isNull().alias("valid"), reason.alias("reason"))


def repair_summary(candidates: DataFrame, samples: int = 10) -> DataFrame:
    """Rows analysed, rows to fix, fixes per implied gender and the smallest ids to fix."""
    c = candidates
    counts = (c.groupBy("region_schema")
              .agg(F.count(F.lit(1)).alias("analysed"), F.count_if("needs_update").alias("to_fix"),
                   F.count_if(F.col("needs_update") & (F.col("determined_gender") == "Female")).alias("female"),
                   F.count_if(F.col("needs_update") & (F.col("determined_gender") == "Male")).alias("male"),
                   F.count_if(F.col("needs_update") & F.col("determined_gender").isNull()).alias("unknown")))
    w = Window.partitionBy("region_schema").orderBy("id")
    first = (c.where(F.col("needs_update")).select("region_schema", "id")
             .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= samples)
             .groupBy("region_schema").agg(F.sort_array(F.collect_list("id")).alias("samples")))
    return (counts.join(first, "region_schema", "left")
            .select("region_schema", "analysed", "to_fix", "female", "male", "unknown",
                    F.coalesce("samples", F.array().cast("array<string>")).alias("samples")))


OUTCOME = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("ticket_id", T.StringType()),
    T.StructField("ticket_name", T.StringType()),
    T.StructField("attempted_at", T.TimestampNTZType()),
    T.StructField("dry_run", T.BooleanType()),
    T.StructField("response_status", T.IntegerType()),
    T.StructField("response_body", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

Transport = Callable[[str, str], tuple[int | None, str | None, str | None]]


def repair_writeback(payloads: DataFrame, attempted_at: str, transport: Transport | None = None,
                     dry_run: bool = True, partitions: int = 8) -> DataFrame:
    """Send each payload's form with ``transport(ticket_id, json_body)`` and return one outcome per payload.

    A dry run sends nothing and needs no Python task.  ``partitions`` caps how many tasks call the
    service at once.  The body is the whole form, so a task that Spark reruns
    sends the same document again; persist the outcomes once (append them to
    the attempt log) before anything reads them.
    """
    if not dry_run and transport is None:
        raise ValueError("a transport is required unless dry_run is set")
    body = F.to_json(F.struct(F.struct(F.col("updated_extra_fields").alias("extraFields")).alias("update_data")))
    rows = payloads.select("ticket_id", "ticket_name", body.alias("body"),
                           F.xxhash64("region_schema", "ticket_id", F.lit(attempted_at)).alias("attempt_id"),
                           F.to_timestamp_ntz(F.lit(attempted_at)).alias("attempted_at"))

    if dry_run:
        nothing = [F.lit(None).cast(OUTCOME[c].dataType).alias(c)
                   for c in ("response_status", "response_body", "error_message")]
        return rows.select("attempt_id", "ticket_id", "ticket_name", "attempted_at", F.lit(True).alias("dry_run"),
                           *nothing).select(OUTCOME.names)

    def send(batches: Iterator) -> Iterator:
        import pandas as pd

        for pdf in batches:
            status, resp, err = [], [], []
            for tid, b in zip(pdf["ticket_id"], pdf["body"]):
                try:
                    s, r, e = transport(tid, b)
                except Exception as exc:
                    s, r, e = None, None, str(exc)
                status.append(s)
                resp.append(r)
                err.append(e)
            yield pd.DataFrame({
                "attempt_id": pdf["attempt_id"], "ticket_id": pdf["ticket_id"], "ticket_name": pdf["ticket_name"],
                "attempted_at": pdf["attempted_at"], "dry_run": False,
                "response_status": pd.array(status, dtype="Int32"), "response_body": resp, "error_message": err,
            })

    return rows.repartition(partitions, "ticket_id").mapInPandas(send, OUTCOME)


def next_attempt_time(attempts: DataFrame) -> str:
    """A second after the last logged attempt; the present time (UTC) for an empty log."""
    last = attempts.agg(F.max("attempted_at")).first()[0]
    return str((last or datetime.now(timezone.utc).replace(tzinfo=None)) + timedelta(seconds=1))


def log_attempts(outcomes: DataFrame, log: str) -> DataFrame:
    """Append outcomes to the attempt log in folder ``log`` and return the stored log.

    Outcomes are computed by this write alone, so a payload is not sent again when the log is read.
    """
    outcomes.write.mode("append").parquet(log)
    return outcomes.sparkSession.read.schema(OUTCOME).parquet(log)


def outcome(dry_run, response_status):
    return (F.when(dry_run, F.lit("dry_run")).when(response_status == 200, F.lit("success"))
            .otherwise(F.lit("failed")))


def repair_ledger(attempts: DataFrame) -> DataFrame:
    """Current repair state per ticket from the append-only attempt log; repeated log rows count once."""
    a = attempts.dropDuplicates(["attempt_id"])
    st = outcome(F.col("dry_run"), F.col("response_status"))
    latest = F.max_by(F.struct("ticket_name", st.alias("update_status"), "error_message", "response_status",
                               "response_body", "attempted_at"),
                      F.struct("attempted_at", "attempt_id"))
    g = (a.groupBy("ticket_id")
         .agg(latest.alias("v"), F.count(F.lit(1)).alias("attempts"),
              F.max(F.when(st == "success", F.col("attempted_at"))).alias("last_success_at")))
    return g.select("ticket_id", "v.ticket_name", "v.update_status", "v.error_message", "v.response_status",
                    "v.response_body", F.col("attempts").cast("int"),
                    F.col("v.attempted_at").alias("last_attempt_at"), "last_success_at")


def repair_status_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("update_status").agg(F.count(F.lit(1)).alias("tickets"))


def recent_repair_failures(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k tickets whose latest attempt failed most recently (a global top-k)."""
    top = (ledger.where(F.col("update_status") == "failed")
           .orderBy(F.desc("last_attempt_at"), F.asc("ticket_id")).limit(k))
    w = Window.orderBy(F.desc("last_attempt_at"), F.asc("ticket_id"))
    return top.select("ticket_id", "ticket_name", "error_message", "response_status", "last_attempt_at",
                      F.row_number().over(w).alias("rank"))
