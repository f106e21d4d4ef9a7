"""URL filtering by host rules and character language models.

Rules name a host and a path start and decide the URLs they fit.  All other URLs are judged
by two variable-order Markov models over characters, one of accepted and one of rejected
URLs: the URLs that the rules decide.  Characters fall into 32 classes (letters, digits as
one, the usual separators, all others), and a model predicts a class from up to three
before it; orders are smoothed into one another, so an unseen context falls back on a
shorter one.  The score is the difference of the mean log-likelihoods per character, and
the cut between the verdicts is the one that errs least on the ruled URLs.

Everything runs as DataFrame functions.  A model has at most 32^4 entries whatever the
input, so the finished table of log ratios can always be broadcast.

Edge cases: a null URL or one without ``://`` has an empty host and path and fits no rule;
the models then judge whatever text there is, and an empty text scores zero; without rules
that accept or reject anything the models know nothing and all URLs score zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.materialize import materialize
from gambit.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host, start of the path, verdict)
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
ORDER = 3
CLASS_BITS = 5
CLASSES = 1 << CLASS_BITS
SMOOTHING = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits the host or a parent of it; else null."""
    rule = verdict = F.lit(None).cast("string")
    for name, start, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _classes(url: Column) -> Column:
    """The URL after its scheme as an array of character classes 0 to 31."""
    text = F.translate(F.coalesce(F.regexp_replace(url, r"(?s)^.*?://", ""), F.lit("")), UPPER, LOWER)
    known = LOWER + "0/.-?"
    plain = F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), r"(?s)[^a-z0/.\-?]", "~")
    letters = F.filter(F.split(plain, ""), lambda c: c != "")
    return F.transform(letters, lambda c: F.instr(F.lit("~" + known), c) - 1)


def _codes(url: Column) -> Column:
    """For each character the code of its class and the three before it (class 0 before the start)."""
    def with_earlier(codes: Column, n: int) -> Column:
        """Codes of ``n`` characters joined with those of the ``n`` before."""
        earlier = F.slice(F.concat(F.array_repeat(F.lit(0), n), codes), 1, F.size(codes))
        return F.zip_with(codes, earlier, lambda now, before: now + before * CLASSES ** n)

    return with_earlier(with_earlier(_classes(url), 1), 2)


def log_ratios(codes: DataFrame) -> DataFrame:
    """``(code, ratio)`` for every possible code, from ``codes(code, accepted)``.

    ``ratio`` is the log of the two models' probabilities for the last class of the code.
    """
    counted = materialize(codes.groupBy("code").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")))
    spark = codes.sparkSession
    shorter = None
    for order in range(ORDER + 1):
        size = CLASSES ** order
        seen = counted.groupBy((F.col("code") % (size * CLASSES)).alias("id")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        level = spark.range(size * CLASSES).join(seen, "id", "left").fillna(0)
        if shorter is None:
            level = level.withColumns({"p_good": F.lit(1 / CLASSES), "p_bad": F.lit(1 / CLASSES)})
        else:
            level = level.withColumn("short", F.col("id") % size).join(shorter, "short")
        context = Window.partitionBy(F.shiftright("id", CLASS_BITS))
        smooth = {f"p_{m}": (F.col(m) + SMOOTHING * F.col(f"p_{m}")) / (F.sum(m).over(context) + SMOOTHING) for m in ("good", "bad")}
        level = level.select("id", *[p.alias(name) for name, p in smooth.items()])
        shorter = level.withColumnRenamed("id", "short")
    return level.select(F.col("id").alias("code"), F.log(F.col("p_good") / F.col("p_bad")).cast("float").alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score``: allow or block for every URL."""
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path"), _codes(F.col("url")).alias("codes"),
                         (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held_out"))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = materialize(ruled.withColumns({"rule": rule, "decision": decision, "row": F.monotonically_increasing_id()}))

    learned = ruled.where("decision is not null and not held_out")
    ratios = log_ratios(learned.select(F.explode("codes").alias("code"), (F.col("decision") == "allow").alias("accepted")))
    kept = [c for c in ruled.columns if c != "codes"]
    scored = materialize(ruled.select(*kept, F.explode_outer("codes").alias("code"))
                         .join(F.broadcast(ratios), "code", "left")
                         .groupBy(*kept).agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score")))
    cut = F.coalesce(best_cut(scored.where("decision is not null and held_out")).scalar(), F.lit(0.0))
    by_model = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("decision", by_model).alias("verdict"), "score")


def best_cut(scored: DataFrame) -> DataFrame:
    """One row with the score that best separates allowed from blocked, in steps of 0.01.

    A cut lies in the middle between neighbouring scores.  Errors count as shares of their own class; the scores fall into few thousand steps.
    """
    steps = (scored.groupBy(F.floor(F.col("score") * 100).alias("step"))
             .agg(F.count_if(F.col("decision") == "allow").alias("good"), F.count_if(F.col("decision") == "block").alias("bad")))
    below, all_steps = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = {m: F.coalesce(F.sum(m).over(below), F.lit(0)) / F.greatest(F.sum(m).over(all_steps), F.lit(1)) for m in ("good", "bad")}
    last = F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, "step")
    errors = steps.select(((last + F.col("step")) / 200).alias("cut"), (share["good"] + 1 - share["bad"]).alias("errors"))
    return errors.agg(F.min_by("cut", F.struct("errors", F.abs("cut"))))


def url_report(spark, folder: str) -> DataFrame:
    """Verdict on every page's URL by the standard rules and the models learned from them."""
    return judge_urls(read_table(spark, folder, "pages"))
