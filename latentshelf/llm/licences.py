"""Finding licence notices through a positional index of their rarest words, with built-in functions only.

Each notice is indexed under its words of highest inverse document frequency in the corpus, with their offsets. An
indexed word in a text votes for the place where its notice would start. Where two votes meet, the notice is laid
over the text: all its mandatory words must be there, and most of its weight.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from latentshelf.functions.columns import ascii_lower, with_pushdown_barrier
from latentshelf.llm.frames import select_id_and_text
from latentshelf.llm.licence_notices import NOTICES, Notice

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 4
MIN_VOTES = 2
MIN_COVERAGE = 0.7
# A shorter notice may be a mere mention, and scores less in proportion.
CONCLUSIVE_WORDS = 5

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_POSTINGS_TYPE = "MAP<STRING, ARRAY<STRUCT<notice: INT, offset: INT>>>"
_TERMS_TYPE = "ARRAY<STRUCT<word: STRING, weight: DOUBLE, mandatory: BOOLEAN>>"
_NOTICES_TYPE = f"ARRAY<STRUCT<label: STRING, base: BOOLEAN, terms: {_TERMS_TYPE}>>"


def tokenize_licence_text(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A null text has none."""
    text = coalesce(text, lit(""))
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        ascii_lower(text)
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _terms(notice: Notice) -> list[tuple[str, bool]]:
    """The words of a notice, each with whether it is mandatory."""
    parts = re.split(r"\{\{|\}\}", notice.text.translate(_ASCII_LOWER))
    terms = [
        (word, place % 2 == 1)
        for place, part in enumerate(parts)
        for word in re.findall(WORD_PATTERN, part)
    ]
    if len(terms) < MIN_VOTES:
        raise ValueError(f"a notice needs at least {MIN_VOTES} words: {notice.text}")
    return terms


def compute_idf(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES
) -> dict[str, float]:
    """The smoothed inverse document frequency, over all documents, of every word of the notices."""
    vocabulary = sorted({word for notice in notices for word, _ in _terms(notice)})
    present = array_distinct(
        F.filter(tokenize_licence_text(col("text")), lambda word: word.isin(vocabulary))
    )
    # Every document also counts under the empty word.
    mentions = select_id_and_text(docs).select(
        explode(array_append(present, "")).alias("word")
    )
    counts = dict(mentions.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


@dataclass(frozen=True)
class NoticeIndex:
    """The postings and the weighted notices as constants. Their size follows the notices, not the corpus."""

    words: list[str]
    postings: Column
    notices: Column
    n_notices: int

    @classmethod
    def build(
        cls, notices: Sequence[Notice], idf: Mapping[str, float]
    ) -> "NoticeIndex":
        """Index each notice under its `INDEXED_WORDS` rarest words."""
        postings, weighted = defaultdict(list), []
        for number, notice in enumerate(notices):
            terms = _terms(notice)
            for offset, (word, _) in sorted(
                enumerate(terms), key=lambda entry: -idf[entry[1][0]]
            )[:INDEXED_WORDS]:
                postings[word].append({"notice": number, "offset": offset})
            weight = sum(idf[word] for word, _ in terms)
            entries = [
                {"word": word, "weight": idf[word] / weight, "mandatory": needed}
                for word, needed in terms
            ]
            weighted.append(
                {"label": notice.label, "base": notice.base, "terms": entries}
            )
        typed = (postings, _POSTINGS_TYPE), (weighted, _NOTICES_TYPE)
        constants = (from_json(lit(json.dumps(value)), kind) for value, kind in typed)
        return cls(list(postings), *constants, len(notices))

    def votes(self, words: Column) -> Column:
        """One sorted number per indexed word and posting, which encodes the notice and where it would start."""
        hits = F.filter(
            transform(words, lambda word, place: when(word.isin(self.words), place)),
            isnotnull,
        )

        def votes_at(place: Column) -> Column:
            return transform(
                self.postings[get(words, place)],
                lambda posting: (place - posting.offset).cast("long") * self.n_notices
                + posting.notice,
            )

        return sort_array(flatten(transform(hits, votes_at)))

    def matches(self, words: Column, votes: Column, min_coverage: float) -> Column:
        """The alignments with enough votes that hold all mandatory words and `min_coverage` of the weight."""

        def is_agreed(vote: Column, place: Column) -> Column:
            return (get(votes, place + (MIN_VOTES - 1)) == vote) & ~get(
                votes, place - 1
            ).eqNullSafe(vote)

        def verified(vote: Column) -> Column:
            number = pmod(vote, lit(self.n_notices)).cast("int")
            start = ((vote - number) / self.n_notices).cast("int")
            notice = get(self.notices, number)

            def credit(term: Column, offset: Column) -> Column:
                return when(get(words, start + offset) == term.word, term.weight).when(
                    ~term.mandatory, 0.0
                )

            coverage = F.round(
                aggregate(
                    transform(notice.terms, credit), lit(0.0), lambda a, b: a + b
                ),
                6,
            )
            return struct(
                notice.label.alias("label"),
                notice.base.alias("base"),
                greatest(start, lit(0)).cast("long").alias("start"),
                least(start + size(notice.terms), size(words))
                .cast("long")
                .alias("end"),
                coverage.alias("coverage"),
            )

        return F.filter(
            transform(F.filter(votes, is_agreed), verified),
            lambda match: match.coverage >= min_coverage,
        )


def scan_licences(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """For each row: `doc_id`, `n_words`, its `matches` in text order, and the `score` of the best, from 0 to 1.

    A match has the notice's `label` and `base`, its range of words from `start` up to `end`, and its `coverage`.
    Overlapping matches are all listed. Texts are read whole, twice, and never shuffled.

    A null or empty text has no words, no matches and score 0. Each row gives one row, whatever its id and also
    when repeated. Other columns are ignored, and an empty table gives an empty result.
    """
    index = NoticeIndex.build(notices, compute_idf(docs, notices))
    words = col("words")
    split = select_id_and_text(docs).select(
        "doc_id",
        with_pushdown_barrier(tokenize_licence_text(col("text")).alias("words")),
    )
    voted = split.select(
        "doc_id", "words", with_pushdown_barrier(index.votes(words).alias("votes"))
    )
    matches = index.matches(words, col("votes"), min_coverage).alias("matches")
    matched = voted.select(
        "doc_id",
        with_pushdown_barrier(size(words).cast("long").alias("n_words"), matches),
    )
    scores = transform(
        "matches",
        lambda match: match.coverage
        * least((match.end - match.start) / CONCLUSIVE_WORDS, lit(1.0)),
    )
    return matched.withColumn("score", coalesce(array_max(scores), lit(0.0)))


def concat_labels(matches: Column) -> Column:
    """The distinct labels of some matches, sorted and separated by commas."""
    return array_join(sort_array(array_distinct(matches.label)), ",")
