"""Distinguish random strings from ordinary identifiers with two character-level Markov models, in pure Spark SQL."""

import string
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingworks.llm.batches import sanitize_text
from filingworks.llm.samples import sample_by_hash

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_",
    "-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)
# State 0 represents both the start of a string and any character outside the alphabet.
_CLASS_OF_STATE = [
    "?",
    *(char_class for char_class in _CHARACTER_CLASSES for _ in char_class),
]
_N_STATES = len(_CLASS_OF_STATE)
_N_TRANSITIONS = _N_STATES**2
# Strings of only lowercase letters use a separate model pair because they lack the usual features of a secret key.
_ONLY_LOWER_CASE = r"^[a-z]*+\z"
# Weight of the character-class backoff for each model pair. Backoff keeps unseen words from scoring as random.
_BACKOFF_WEIGHTS = (0.3, 0.15)

# Common words in source code identifiers and configuration.
CODE_WORDS = """
    abstract access account action adapter address application array async attribute auth back base batch binary
    block buffer build byte cache callback change check child class client column command component config connection
    content context controller convert copy count create current data debug default delete device display document
    dynamic element enable entry error event exception execute export factory field file filter find first flag
    format frame function get global graph group handler hash header helper host http image import index info init
    input instance interface item java job json key label layout length level library limit link list load local
    lock log main manager map max message method model module name network next node number object offset option
    output package page parse path pixel policy process project property provider proxy public query queue range read
    request resource response result schema search server service session set size source sql start state status
    stream string style sync system table task test text thread time type update user util valid value version view
    widget window worker wrapper write xml zone
""".split()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _encode_states(text: Column) -> Column:
    return F.transform(
        F.split(text, ""), lambda character: F.position(character, F.lit(ALPHABET))
    )


def _transition_offset(token: Column) -> Column:
    """Return the offset of the token's model pair in the combined transition table."""
    return token.rlike(_ONLY_LOWER_CASE).cast("int") * _N_TRANSITIONS


def _encode_transitions(token: Column) -> Column:
    """Encode each character of a token as a transition index derived from the previous and current states."""

    def to_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.ifnull(F.get(states, i - 1), F.lit(0)) * _N_STATES
            + state,
        )

    return let(_encode_states(token), to_transitions)


def _log_probabilities(counts: Counter, backoff_weight: float) -> list[float]:
    """Compute the smoothed log probability of every transition from the observed counts."""
    state_counts = Counter()
    class_counts = Counter()
    class_transition_counts = Counter()
    for transition, count in counts.items():
        prev_state, state = divmod(transition, _N_STATES)
        state_counts[prev_state] += count
        class_counts[_CLASS_OF_STATE[prev_state]] += count
        class_transition_counts[
            _CLASS_OF_STATE[prev_state], _CLASS_OF_STATE[state]
        ] += count

    def transition_probability(prev_state: int, state: int) -> float:
        source = _CLASS_OF_STATE[prev_state]
        target = _CLASS_OF_STATE[state]
        class_prob = (
            (class_transition_counts[source, target] + 1)
            / (class_counts[source] + len(_CHARACTER_CLASSES) + 1)
            / len(target)
        )
        char_prob = (counts[prev_state * _N_STATES + state] + class_prob) / (
            state_counts[prev_state] + 1
        )
        return backoff_weight * class_prob + (1 - backoff_weight) * char_prob

    return [
        log(transition_probability(*divmod(transition, _N_STATES)))
        for transition in range(_N_TRANSITIONS)
    ]


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings to ordinary identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Fit the model on the ``sample`` and ``is_random`` columns, ignoring rows with null or empty values.

        Only transition counts are collected to the driver, at most four per state pair. With no samples, every ratio is 0.
        Self-transitions are capped at 0, so repeated characters in separators or placeholders never indicate randomness.
        """
        transitions = samples.where("sample <> '' AND is_random IS NOT NULL").select(
            F.col("is_random").cast("boolean"),
            _transition_offset(F.col("sample")).alias("first"),
            F.explode(_encode_transitions(F.col("sample"))).alias("transition"),
        )
        counts, log_ratios = defaultdict(Counter), []
        for is_random, offset, transition, count in (
            transitions.groupBy(*transitions.columns).count().collect()
        ):
            counts[offset, is_random][transition] = count
        for offset, backoff_weight in zip((0, _N_TRANSITIONS), _BACKOFF_WEIGHTS):
            log_prob_pairs = zip(
                *(
                    _log_probabilities(counts[offset, is_random], backoff_weight)
                    for is_random in (True, False)
                )
            )
            ratios = [
                round(random_log_prob - identifier_log_prob, 4)
                for random_log_prob, identifier_log_prob in log_prob_pairs
            ]
            ratios[:: _N_STATES + 1] = [
                min(ratio, 0) for ratio in ratios[:: _N_STATES + 1]
            ]
            log_ratios += ratios
        return cls(tuple(log_ratios))

    def log_likelihood_ratios(self, token: Column, char_penalty: float = 0.0) -> Column:
        """Compute the log-likelihood ratio, in nats, of a token being a random string rather than an identifier.

        ``total`` scores the whole token. ``best`` is the highest score of any substring, minus ``char_penalty`` per character.
        """
        ratio_table = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def update_scores(offset: Column, acc: Column, state: Column) -> Column:
            ratio = ratio_table[offset + acc["state"] * _N_STATES + state]
            ending_here = F.greatest(
                acc["ending_here"] + ratio - char_penalty, F.lit(0)
            )
            best = F.greatest(acc["best"], ending_here)
            fields = {
                "state": state,
                "total": acc["total"] + ratio,
                "ending_here": ending_here,
                "best": best,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def score_token(offset: Column) -> Column:
            def score_chunk(initial: Column, chunk: Column) -> Column:
                return F.aggregate(
                    _encode_states(chunk),
                    initial,
                    lambda acc, state: update_scores(offset, acc, state),
                )

            # A token can be an entire embedded file, so split it into characters one chunk at a time.
            chunks = F.regexp_extract_all(token, F.lit("(?s).{1,4096}"), 0)
            return F.aggregate(
                chunks,
                F.expr(
                    "struct(0 AS state, 0D AS total, 0D AS ending_here, 0D AS best)"
                ),
                score_chunk,
            )

        return let(_transition_offset(token), score_token)


def sample_words(
    docs: DataFrame,
    n_documents: int = 1000,
    n_words: int = 4000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[str]:
    """Sample up to ``n_words`` lowercase ASCII words from up to ``n_documents`` ids, without shuffling the documents."""
    texts = docs.select(id_column, text_column).toDF("id", "text")
    sampled_texts = texts.join(
        F.broadcast(sample_by_hash(texts.select("id"), "id", n_documents)),
        "id",
        "left_semi",
    )
    words = sampled_texts.select(
        F.explode(
            F.regexp_extract_all(sanitize_text("text"), F.lit(r"\b[a-z]{2,15}\b"), 0)
        ).alias("word")
    )
    return [
        row.word
        for row in words.distinct()
        .orderBy(F.xxhash64("word"), "word")
        .limit(n_words)
        .collect()
    ]


def generate_labelled_samples(
    spark: SparkSession, words: Sequence[str] = (), n_per_style: int = 4000
) -> DataFrame:
    """Generate synthetic ``sample`` and ``is_random`` training rows for use when no labelled findings are available.

    Random samples are hashes in common key encodings. Non-random samples draw equally from ``CODE_WORDS``
    and the corpus ``words``, joined in common identifier, path and version formats.
    """
    code_words, corpus_words = (
        F.split(F.lit(" ".join(pool)), " ")
        for pool in (CODE_WORDS, words or CODE_WORDS)
    )
    pools = spark.range(n_per_style).withColumn(
        "pool", F.when(F.expr("id % 2 = 0"), code_words).otherwise(corpus_words)
    )
    components = pools.selectExpr(
        *(f"pool[pmod(hash(id, '{name}'), size(pool))] AS {name}" for name in "abc"),
        "sha2(string(id), 256) AS hexadecimal",
        "base64(substring(unhex(sha2(string(id), 512)), 1, 48)) AS base64",
        "concat(conv(hex(xxhash64(id, 1)), 16, 36), conv(hex(xxhash64(id, 2)), 16, 36)) AS base36",
        "string(pmod(xxhash64(id), 1000000000000)) AS digits",
    )
    styles = {
        True: (
            "hexadecimal",
            "upper(left(hexadecimal, 16))",
            "base64",
            "translate(base64, '+/', '-_')",
            "base36",
            "lower(base36)",
            "regexp_replace(lower(base64), '[^a-z]', '')",
        ),
        False: (
            "concat(a, b, c)",
            "concat(a, initcap(b), initcap(c))",
            "concat(initcap(a), initcap(b), initcap(c))",
            "concat_ws('_', a, b, c)",
            "upper(concat_ws('_', a, b, c))",
            "concat_ws('/', '', a, b, c)",
            "concat_ws('-', a, b, IF(length(c) % 2 = 0, c, right(digits, 4)))",
            "IF(length(a) % 2 = 0, digits, concat(right(digits, 4), '-', left(digits, 2), '-', a, right(digits, 1)))",
        ),
    }
    row_exprs = (
        f"struct({style} AS sample, {label} AS is_random)"
        for label in styles
        for style in styles[label]
    )
    return components.selectExpr(f"inline(array({', '.join(row_exprs)}))")
