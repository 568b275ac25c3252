"""Quality rules for documents and for the hosts that they come from, in built-in expressions only.

A host whose documents mostly fail the rules is not trusted with the rest either. Two failures out of two say little,
though, so each host's rate is shrunk towards a beta prior that is fitted to all hosts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.support.expressions import index_range, let
from orderflow.llm.support.rows import doc_id, text
from orderflow.operators.skew import salted_join
from orderflow.storage import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3

# The prior weighs as much as this many documents at least and at most. The upper end is for hosts that differ by no
# more than chance, and leaves a large host the means to stand out.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """What to expect of a host before seeing it: a ``mean`` failure rate, as if seen in ``weight`` documents."""

    mean: float
    weight: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> "BetaPrior":
        """Match the moments of a beta-binomial model to the ``documents`` and ``failures`` of all hosts."""
        size = F.col("documents").cast("double")
        failed = F.col("failures").cast("double")
        sums = (
            F.count("*"),
            F.sum(size),
            F.sum(failed),
            F.sum(size * size),
            F.sum(failed * failed / size),
        )
        count, documents, failures, squared_sizes, squared_failures = hosts.agg(
            *sums
        ).first()
        least, most = _PRIOR_WEIGHTS
        if not count:
            return cls(0.0, most)
        mean = failures / documents
        variance = mean * (1 - mean)
        beyond_chance = squared_failures - documents * mean**2 - variance * (count - 1)
        if_all_or_nothing = variance * (
            documents - squared_sizes / documents - (count - 1)
        )
        if beyond_chance <= 0 or if_all_or_nothing <= 0:
            return cls(mean, most)
        return cls(mean, min(most, max(least, if_all_or_nothing / beyond_chance - 1)))

    def shrink(self, failures: Column, documents: Column) -> Column:
        """The posterior mean of a host's failure rate."""
        return (failures + self.mean * self.weight) / (documents + self.weight)


def extract_host(url: Column) -> Column:
    """The host of a URL in lower case, without a leading ``www.``. It is null if there is none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.|\.$", ""
    )


def evaluate_quality(
    docs: DataFrame,
    *,
    host: Column | str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Measure every document, and keep those that pass the rules and come from a host that mostly does.

    Returns for every row ``doc_id``, the measures of ``text_measures``, ``base_failed`` (too few words, or too many
    in repeated windows), ``kept``, the ``host`` and its shrunken ``host_failure_rate``.

    A null or blank text has no words and fails, and texts of any length count in full. Every row counts towards its
    host, even if it is repeated or has no id. A row without a host is judged by its own text alone. A value exactly
    at a limit passes. An empty table gives no rows, and other columns are ignored.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string").alias("host")
    measured = materialize(
        docs.select(doc_id(), host, compute_text_metrics(text()).alias("measures"))
    )
    words = F.col("measures.n_words")
    repeated = F.col("measures.n_repeat_words")
    measured = measured.withColumn(
        "base_failed",
        (words < min_words) | (100 * repeated > max_repeat_percent * words),
    )

    counts = F.count("*").alias("documents"), F.count_if("base_failed").alias(
        "failures"
    )
    hosts = materialize(
        measured.filter(F.col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    rate = BetaPrior.fit(hosts).shrink(F.col("failures"), F.col("documents"))
    verdicts = hosts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > max_host_failure_rate).alias("distrusted"),
    )

    kept = ~F.col("base_failed") & ~F.coalesce("distrusted", F.lit(False))
    judged = salted_join(measured, verdicts, "host", ["doc_id", "measures"], "left")
    return judged.select(
        "doc_id",
        "measures.*",
        "base_failed",
        kept.alias("kept"),
        "host",
        "host_failure_rate",
    )


def compute_text_metrics(content: Column) -> Column:
    """A struct of counts for a text that isn't null. Words are separated by ASCII white space.

    ``n_words`` and ``word_chars`` count the words and their code points, and ``n_symbols`` the characters typical of
    markup. ``n_dup_lines`` counts the lines with a word that equal an earlier line, and ``n_repeat_words`` the words
    in windows of three that occur more than once.
    """
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def measures(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(content, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda filled: F.size(filled) - F.size(F.array_distinct(filled))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(F.regexp_extract_all(content, F.lit(_WORD_PATTERN), 0), measures)


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows to bring equal ones together: all as cheap integers first, then the suspects by their words."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_WINDOW_WORDS)]

    starts = index_range(F.size(words) - (_WINDOW_WORDS - 1))
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start),
    )
    suspects = _filter_duplicates_by_key(
        hashed, lambda packed: F.shiftright(packed, 32)
    )
    suspect_starts = F.transform(
        suspects, lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    spelled = F.transform(
        suspect_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        ),
    )
    repeats = _filter_duplicates_by_key(spelled, lambda entry: entry["words"])
    covered = F.transform(
        repeats,
        lambda entry: F.sequence(entry["start"], entry["start"] + (_WINDOW_WORDS - 1)),
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values that, once sorted, agree in ``key`` with the one before or after them."""

    def keep_equal(ordered: Column) -> Column:
        def has_equal(value: Column, place: Column) -> Column:
            return (key(value) == key(F.get(ordered, place - 1))) | (
                key(value) == key(F.get(ordered, place + 1))
            )

        return F.filter(ordered, has_equal)

    return let(F.sort_array(values), keep_equal)
