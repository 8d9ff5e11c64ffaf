"""Form columns that tenants choose themselves, what forms hold, and the redeemed codes of partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.text import strip


def custom_fields(admitted: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add a column for each name in ``mapping``, with the answer that the tenant's form has for it.

    ``mapping`` has (region_schema, column, form_key), once for each tenant and
    column.  It is null where a tenant lacks the column or the form the answer.
    The mapping has the size of a configuration, and becomes one map per tenant,
    so that tickets are joined once.
    """
    names = sorted(r[0] for r in mapping.select("column").distinct().collect())
    keys = mapping.groupBy("region_schema").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "form_key"))).alias("_keys"))
    answers = [F.try_element_at("extraFields", F.try_element_at("_keys", F.lit(n))).alias(n) for n in names]
    return admitted.join(keys, "region_schema", "left").select("region_schema", F.col("_id").alias("id"), *answers)


def form_profile(admitted: DataFrame, mapping: DataFrame) -> DataFrame:
    """How the tickets of each tenant answer every question of its form, and the columns that read it.

    Questions that only ``mapping`` names are listed too, with no answers: a
    column that reads one is probably mapped wrongly.  An answer is the text
    without surrounding white space, if any is left.  Answers are counted before
    questions, so one that nearly all tickets give is summed up before it is shuffled.
    """
    # One entry without a key stands for the ticket itself, so that tickets are counted in the same pass.
    ticket = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    entries = F.coalesce(F.concat(ticket, F.map_entries("extraFields")), ticket)
    answer = strip("e.value")
    answers = (admitted.select("region_schema", F.explode(entries).alias("e"))
               .groupBy("region_schema", F.col("e.key").alias("form_key"), F.when(answer != "", answer).alias("answer"))
               .agg(F.count("*").alias("n")))
    given = F.col("answer").isNotNull()
    questions = answers.groupBy("region_schema", "form_key").agg(
        F.sum("n").alias("rows"), F.sum(F.when(given, F.col("n"))).alias("answered"), F.count("answer").alias("distinct_answers"),
        F.min(F.when(given, F.struct((-F.col("n")).alias("less"), "answer"))).alias("top"))
    columns = mapping.where("form_key IS NOT NULL").groupBy("region_schema", "form_key").agg(
        F.sort_array(F.collect_set("column")).alias("mapped_columns"))
    tickets = F.max(F.when(F.col("form_key").isNull(), F.col("rows"))).over(Window.partitionBy("region_schema"))
    none = F.lit(0).cast("long")
    return (questions.join(columns, ["region_schema", "form_key"], "full").withColumn("tickets", tickets)
            .where("form_key IS NOT NULL AND tickets IS NOT NULL")
            .select("region_schema", "form_key", "tickets", F.coalesce("answered", none).alias("answered"),
                    F.coalesce("distinct_answers", none).alias("distinct_answers"), F.col("top.answer").alias("top_answer"),
                    F.coalesce(-F.col("top.less"), none).alias("top_count"),
                    F.coalesce("mapped_columns", F.array().cast("array<string>")).alias("mapped_columns")))


def mark_redeemed(partner_lines: DataFrame, series_export: DataFrame) -> DataFrame:
    """Add ``redeemed`` to each line of a partner's code list: 'yes', 'no', or '' without a code cell.

    ``partner_lines`` has the line's ``cells``, of which the fourth is the code.
    ``series_export`` has each ``code`` and how often it was ``used``, as text;
    one use makes a code redeemed, also if another line of the export says
    otherwise.  White space around codes and numbers doesn't count, but case does.
    """
    redeemed = series_export.where(strip("used") == "1").select(strip("code").alias("_code"), F.lit("yes").alias("_hit")).distinct()
    code = strip(F.get("cells", 3))
    return (partner_lines.withColumn("_code", F.when(code != "", code)).join(redeemed, "_code", "left")
            .select(*partner_lines.columns, F.when(F.size("cells") > 3, F.coalesce("_hit", F.lit("no")))
                    .otherwise(F.lit("")).alias("redeemed")))
