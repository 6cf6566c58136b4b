"""Detect and redact keys and passwords using only built-in DataFrame functions.

Three regexes match the common formats. Any other long run of key characters is a secret if it is
far more likely under a character-level Markov model of random strings than under one of ordinary
words and identifiers. A scan is a single projection with no shuffle, and its cost is nearly linear
in the text length regardless of the number of secrets.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    call_function,
    col,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    explode,
    floor,
    get,
    greatest,
    initcap,
    inline,
    left,
    lit,
    log,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from dailybars.llm.documents import doc_id, row_struct, unpack_rows, whole_text
from dailybars.llm.sampling import sample_training_documents

SECRET_KINDS = ("assign", "access", "hex", "random")
# (regex, secret's capture group, min length) for each kind but "random". The group ends the match.
_PATTERNS = (
    (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    (r"AKIA[A-Z0-9]{14,}", 0, 18),
    (r"[0-9a-f]{16,}", 0, 16),
)
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_N_STATES = len(_ALPHABET) + 1
_SPANS_TYPE = "array<struct<start: int, kind: int, end: int>>"

# Common words in identifiers and paths, listed here because a prose corpus may lack them.
_NAME_PARTS = """
abstract access account action adapter address admin api application array async attribute auth
background base batch binary body buffer build builder button cache callback change check class
client column command common component config configuration connection container content context
controller count create current customer data database default delete description directory display
document download element enabled engine entity environment error event exception execute export
factory field file filter find first format from function get global group handler header height
helper http id image index initialize input instance interface internal invalid is item java json
key layout length library link list listener load local lock logger manager map max message method
model module name network next node null number object of offset on option order output package page
parameter parse path payment point policy process product project property provider public query
queue read record reference request resource response result row schema search security select
server service session set settings size source start state status storage stream string style sync
system table target task template test text thread timeout to type update url user utils validate
value version view width window with worker wrapper write xml zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios of character bigrams in secrets versus ordinary text.

    A run of at least ``min_length`` key characters is a secret if its log ratios sum to at least
    ``min_log_ratio`` and average at least ``min_mean_log_ratio`` per character.
    """

    log_ratios: tuple[float, ...] = (0.0,) * _N_STATES**2
    min_length: int = 16
    min_log_ratio: float = 12.0
    min_mean_log_ratio: float = 0.5

    def log_ratio(self, candidate: Column) -> Column:
        lookup = lit(np.array(self.log_ratios))
        return aggregate(
            _bigram_indices(candidate), lit(0.0), lambda acc, i: acc + lookup[i]
        )

    def is_random(self, candidate: Column) -> Column:
        threshold = greatest(
            lit(self.min_log_ratio), F.length(candidate) * self.min_mean_log_ratio
        )
        return self.log_ratio(candidate) >= threshold


def build_training_samples(
    docs: DataFrame, max_documents: int = 200, words_per_document: int = 60
) -> DataFrame:
    """Generate synthetic ``sample`` and ``is_secret`` training rows from an unlabelled corpus.

    Samples up to ``words_per_document`` distinct words from each of at most ``max_documents``
    documents. Each word is a negative example and seeds two more: a negative (an identifier in a
    common style, or filler such as a row of dashes) and a positive (a random string in a common
    encoding).
    """
    words = array_distinct(
        regexp_extract_all(whole_text(), lit(r"\b[A-Za-z]{2,40}\b"), 0)
    )
    hashed_words = transform(words, lambda word: struct(xxhash64("doc_id", word), word))
    seeds = sample_training_documents(docs, max_documents).select(
        inline(F.slice(sort_array(hashed_words), 1, words_per_document)).alias(
            "seed", "word"
        )
    )

    def choose(options: Column, salt: int) -> Column:
        return options[pmod(F.hash("seed", lit(salt)), size(options))]

    parts = [choose(split(lit(" ".join(_NAME_PARTS)), " "), salt) for salt in range(3)]
    capitalized = [initcap(part) for part in parts]
    number = pmod("seed", choose(lit([10, 100, 2100]), 3)).cast("string")
    identifiers = array(
        concat(parts[0], *capitalized[1:]),
        concat(*capitalized),
        concat(parts[0], upper(parts[1]), capitalized[2]),
        concat(parts[0], initcap("word"), capitalized[1], number),
        upper(concat_ws("_", *parts, "word")),
        concat_ws("_", *parts),
        concat_ws("-", parts[0], "word", number, parts[1]),
        concat_ws("/", *parts, concat(lit("v"), number)),
        repeat(choose(split(lit(_ALPHABET), ""), 6), 40),
    )
    digest = sha2(col("seed").cast("string"), 256)
    base64 = F.base64(unhex(left(digest, lit(48))))
    base62 = translate(base64, "+/", "")
    encodings = [
        base64,
        translate(base64, "+/", "-_"),
        base62,
        upper(base62),
        lower(base62),
    ]
    keys = array(*encodings, left(digest, lit(24)), upper(left(digest, lit(24))))
    labelled = [
        col("word"),
        lit(False),
        choose(identifiers, 4),
        lit(False),
        choose(keys, 5),
    ]
    return seeds.select(
        stack(lit(3), *labelled, lit(True)).alias("sample", "is_secret")
    )


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models, with add-half smoothing, to rows of ``sample`` and ``is_secret``.

    Rows containing a null are ignored. If either class has no samples, the model detects nothing.
    """
    sample = col("sample")
    is_secret = col("is_secret")
    position = explode(sequence(lit(1), F.length(sample) - 1))
    bigrams = samples.filter(F.length(sample) > 1).select(
        sample, is_secret, position.alias("at")
    )
    first, second = (
        _character_index(substring(sample, col("at") + i, 1)) for i in (0, 1)
    )
    counts = bigrams.groupBy((first * _N_STATES + second).alias("pair")).agg(
        count_if(is_secret).alias("secret"), count_if(~is_secret).alias("ordinary")
    )
    all_bigrams = samples.sparkSession.range(0, _N_STATES**2, 1, 1).toDF("pair")
    first_char_window = Window.partitionBy(floor(col("pair") / _N_STATES))

    def log_prob(count_col: str) -> Column:
        smoothed = zeroifnull(count_col) + 0.5
        return log(smoothed / F.sum(smoothed).over(first_char_window))

    log_ratio = F.round(log_prob("secret") - log_prob("ordinary"), 2).alias("log_ratio")
    rows = sorted(
        all_bigrams.join(counts, "pair", "left").select("*", log_ratio).collect()
    )
    if not any(row.secret for row in rows) or not any(row.ordinary for row in rows):
        return SecretModel()
    return SecretModel(tuple(row.log_ratio for row in rows))


def find_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start``, exclusive ``end``).

    Offsets are in code points. Spans are sorted by start, then in ``SECRET_KINDS`` order. Spans of
    the same kind never overlap, and a ``random`` span contained in another span is dropped. Null or
    empty texts have no spans. Duplicate rows and rows with a null ID are scanned as usual.

    An ``assign`` span covers the assigned value. With ``whole_matches`` it starts at the key name.
    """

    def resolve_kind_name(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span.kind].alias("kind")
        return struct(kind, span.start.alias("start"), span.end.alias("end"))

    texts = docs.select(doc_id(), whole_text())
    spans = _find_secret_spans(col("text"), model, whole_matches)
    return texts.select("doc_id", transform(spans, resolve_kind_name).alias("spans"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with a single ``mask``.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    texts = docs.select(row_struct(docs), whole_text())
    scanned = texts.withColumn("spans", _find_secret_spans(col("text"), model))
    masked = array_join(_split_around_spans(col("text"), col("spans")), mask)
    return unpack_rows(
        scanned, when(size("spans") > 0, masked).otherwise(col("row.text"))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def pass_indices(initial: Column) -> Column:
        return sequence(lit(0), log2(size(initial) + 1).cast("int"))

    return _let(
        values, lambda initial: aggregate(pass_indices(initial), initial, scan_step)
    )


def _character_index(character: Column) -> Column:
    """Return the character's one-based index in ``_ALPHABET``, or 0 if it is absent."""
    return F.position(character, lit(_ALPHABET))


def _bigram_indices(candidate: Column) -> Column:
    """Return the lookup table index of each character bigram."""
    char_indices = transform(split(candidate, ""), _character_index)

    def encode_bigrams(states: Column) -> Column:
        return transform(
            F.slice(states, 2, size(states)), lambda x, i: states[i] * _N_STATES + x
        )

    return _let(char_indices, encode_bigrams)


def _find_pattern_spans(
    text: Column,
    kind: int,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return the spans of capture groups that satisfy ``predicate``, or of their ``whole_matches``.

    A match's end offset is the cumulative length of all gaps and matches up to and including it.
    """

    def full_match_length(length: Column, match: Column) -> Column:
        return when(length > 0, F.length(match))

    def build_spans(lengths: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0)
        gaps = split(text, pattern)
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(concat(gap, match))
        )
        spans = zip_with(
            _prefix_scan(end_deltas, lambda a, b: a + b),
            (
                zip_with(lengths, matches, full_match_length)
                if whole_matches and group
                else lengths
            ),
            lambda end, length: when(length > 0, struct(end - length, lit(kind), end)),
        )
        valid_spans = when(
            array_max(lengths) > 0, array_compact(spans).cast(_SPANS_TYPE)
        )
        return valid_spans.otherwise(array().cast(_SPANS_TYPE))

    captures = regexp_extract_all(text, lit(pattern), group)
    return _let(
        transform(captures, lambda x: when(predicate(x), F.length(x))), build_spans
    )


def _min_length_predicate(min_length: int) -> Callable[[Column], Column]:
    return lambda value: F.length(value) >= min_length


def _find_secret_spans(
    text: Column, model: SecretModel, whole_matches: bool = False
) -> Column:
    random_kind = SECRET_KINDS.index("random")
    key_char_class = "[A-Za-z0-9+/_-]"
    candidate_pattern = (
        f"(?<!{key_char_class}){key_char_class}{{{model.min_length},}}={{0,2}}"
    )
    spans_by_kind = [
        _find_pattern_spans(
            text, kind, pattern, group, _min_length_predicate(length), whole_matches
        )
        for kind, (pattern, group, length) in enumerate(_PATTERNS)
    ]
    spans_by_kind.append(
        _find_pattern_spans(text, random_kind, candidate_pattern, 0, model.is_random)
    )

    def drop_nested_random_spans(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return (span.kind != random_kind) | (span.end > zeroifnull(prev_max_end))

        return _let(
            _prefix_scan(spans.end, greatest),
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, get(max_ends, i - 1))
            ),
        )

    return _let(sort_array(concat(*spans_by_kind)), drop_nested_random_spans)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the sorted spans, merging overlaps."""
    starts = array_prepend(_prefix_scan(spans.end, greatest), 0)
    ends = array_append(spans.start, F.length(text))

    # UTF-32 is fixed-width, so a segment can be sliced without scanning from the start of the text.
    # Prepend a byte order mark (BOM) so the decoder does not strip a segment's own leading U+FEFF.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        raw = substring(utf32, 4 * start + 1, 4 * (end - start))
        return when(end >= start, decode(concat(unhex(lit("0000FEFF")), raw), "UTF-32"))

    def extract_segments(utf32: Column) -> Column:
        return array_compact(
            zip_with(starts, ends, lambda start, end: slice_text(utf32, start, end))
        )

    return _let(encode(text, "UTF-32"), extract_segments)
