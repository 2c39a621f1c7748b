"""Review text: sentence splitting and a lexicon sentiment scorer, as Spark expressions.

The scorer is built from regular expressions and array functions evaluated in the JVM,
with no Python worker and no shuffle: labelling is a projection over the reviews.

Rules: a review is cut into sentences at '.', '!' and '?'. Each word scores +1 or -1 from
the lexicon, flipped when one of the two words before it is a negator. A sentence's
label is the sign of its score; a review's label is the sign of its positive minus
negative sentences. Zero, or no text, is 'na'.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.parsing import strip_spaces

# Opinion words that mark a sentence as approving.
POSITIVE_WORDS = (
    "amazing", "brilliant", "delightful", "enjoyed", "excellent", "fantastic", "friendly",
    "good", "great", "happy", "helpful", "impressive", "love", "loved", "lovely", "nice",
    "outstanding", "perfect", "pleasant", "satisfactory", "satisfied", "superb", "wonderful",
)
# Opinion words that mark a sentence as disapproving.
NEGATIVE_WORDS = (
    "annoying", "awful", "bad", "broken", "chaotic", "dirty", "disappointed", "disappointing",
    "dreadful", "hated", "horrible", "messy", "poor", "rude", "slow", "terrible", "unhelpful",
    "useless", "worst",
)
# Words that reverse the opinion word following them.
NEGATORS = ("not", "never", "no", "hardly", "isn't", "wasn't", "weren't", "don't", "didn't")

SENTENCE_BREAK = r"[.!?]"


def _literal_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def sentences(text: Column) -> Column:
    """Trimmed, non-empty pieces of ``text`` between sentence terminators (empty for null)."""
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCE_BREAK), strip_spaces)
    return F.filter(pieces, lambda s: F.length(s) > 0)


def _alternation(words) -> str:
    return "(?:" + "|".join(words) + ")"


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), 0))


def sentence_score(sentence: Column) -> Column:
    """Sum of word polarities in one sentence, negation applied.

    Four regex counts over the lower-cased sentence: opinion words of each polarity, and
    those preceded by a negator one or two words earlier, which count the other way.
    """
    lowered = F.lower(sentence)
    pos, neg, negator = _alternation(POSITIVE_WORDS), _alternation(NEGATIVE_WORDS), _alternation(NEGATORS)
    flipped = rf"\b{negator}\s+(?:[a-z']+\s+)?"
    positives = _count(lowered, rf"\b{pos}\b")
    negatives = _count(lowered, rf"\b{neg}\b")
    flipped_pos = _count(lowered, rf"{flipped}{pos}\b")
    flipped_neg = _count(lowered, rf"{flipped}{neg}\b")
    return positives - negatives - 2 * (flipped_pos - flipped_neg)


def label_of(score: Column) -> Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("na")


def sentence_label(sentence: Column) -> Column:
    return label_of(sentence_score(sentence))


def review_label(text: Column) -> Column:
    """'positive', 'negative' or 'na' for a whole review; null or blank text is 'na'."""
    signs = F.transform(sentences(text), lambda s: F.signum(sentence_score(s)).cast("int"))
    return label_of(F.aggregate(signs, F.lit(0), lambda acc, x: acc + x))


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Unicode normal form C, which Spark has no function for."""
    return text.str.normalize("NFC")


def normal_form(values: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the text in Unicode normal form C, without white space at its ends, in lower case."""
    return values.withColumn(out, F.lower(strip_spaces(_composed(F.col(column)))))
