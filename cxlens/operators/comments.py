"""What survey comments talk about, and how those who mention it score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.functions import kpi

# A word is letters and combining marks from a letter on; only white space may part a pair of words.
WORD, SPACE = r"\p{L}[\p{L}\p{M}]*+", r"[ \t\r\n]+"


def comment_terms(comment: Column) -> Column:
    """The different words and pairs of neighbouring words of a text, in lower case."""
    pattern = F.lit(f"({WORD})(?=(?:{SPACE}({WORD}))?)")
    words, followers = (F.regexp_extract_all(comment, pattern, F.lit(group)) for group in (1, 2))
    pairs = F.zip_with(words, followers, lambda word, follower: F.when(follower != "", F.concat_ws(" ", word, follower)))
    return F.array_distinct(F.transform(F.concat(words, F.array_compact(pairs)), F.lower))


def comment_term_drivers(nps: DataFrame) -> DataFrame:
    """NPS of the surveys whose comment holds a term, for every term; each survey counts once per term."""
    terms = nps.select("nps_score", F.explode(comment_terms(F.col("comment"))).alias("term"))
    g = terms.groupBy("term").agg(*kpi.nps_parts())
    return g.select("term", F.col("answers").alias("surveys"), "promoters", "detractors",
                    kpi.nps_value(F.col("promoters"), F.col("detractors"), F.col("answers")).alias("nps"))
