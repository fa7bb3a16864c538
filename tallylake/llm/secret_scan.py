"""Detect and redact credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates: values assigned to names like ``password``, passwords in
URLs, private key blocks and long opaque strings. Most of those are hashes, ids and placeholders.
The forest distinguishes them from secrets by length, character transitions, dictionary coverage,
the document's path and the surrounding words.

Scanning is a single projection of built-in functions, with no shuffles, joins or Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    greatest,
    inline_outer,
    least,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallylake.llm.columns import (
    eval_once,
    pack_columns,
    prefix_sums,
    sanitize_text,
    unpack_columns,
)
from tallylake.llm.forest import RandomForest
from tallylake.sources.scratch import staged

REDACTION = "[SECRET]"

# Words commonly found in identifiers and placeholders.
DICTIONARY = tuple(
    """access account admin api app auth base bucket build cache change client code config create
    data default dummy env environ error example fake field file get handler header here host index
    insert item key list load local login manager name none null number object param pass password
    path placeholder private process public read redacted replace request required response result
    sample secret server service session set settings string test the this todo token true type
    update user util value view word write your""".split()
)
# Context keywords that indicate a credential, a plain identifier and sample data, respectively.
_CONTEXT_PATTERNS = (
    "key|token|secret|pass|pwd|auth|bearer|credential|://",
    r"sha\d|md5|hash|checksum|digest|commit|revision|etag|integrity|cache|public|number|\bu*id\b",
    r"(?<![.@])example(?!\.)|sample|dummy|fake|placeholder",
)
# Path fragments that indicate sample data, configuration and generated files, respectively.
_PATH_PATTERNS = (
    "test|fixture|example|sample|mock|docs?/",
    r"\.env|conf|setting|secret|deploy",
    r"[.-]lock|\.sum",
)
# Token prefixes used by well-known services.
_PROVIDER_PREFIX_PATTERN = (
    "^(AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abps]-|eyJ)"
)

_CANDIDATE_PATTERN = r"""(?x) (?<![\w+/-]) (?:
    (?<=[:=\x20"']) (?<=[:=]\x20{0,2}["']?)
    (?<=(?i:key|token|secret|pass|password|passwd|pwd|auth)["']?\x20{0,2}[:=]\x20{0,2}["']?)
    [^\s"'`,;:=] [^\s"'`,;]{5,}+
  | (?<=:) (?<=://[^\s:/@]{1,64}:) [^\s/@]{4,}+ (?=@)
  | (?<=\n) (?<=PRIVATE\x20KEY-----\r?\n) [\w+/=\r\n]{40,} (?<![\r\n])
  | (?=[\w+/-]{16}) (?=[\w+/-]*?(?:\d|\w[A-Z])) [\w+/-]++ (?:\.[\w-]{10,}+){0,2} ={0,2}
)"""
_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Scanner:
    """A trained forest and the dictionary used to compute its features."""

    forest: RandomForest
    dictionary: tuple[str, ...]


def extract_candidates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return one row per candidate (``value``, ``before``, ``after``) to label for `train`.

    All input columns except the text column are preserved.
    """
    candidates_df = _with_candidates(
        pack_columns(docs, text=sanitize_text(text_column))
    )
    exploded_df = candidates_df.select("row", inline_outer("candidates")).filter(
        "value IS NOT NULL"
    )
    candidate_columns = {name: col(name) for name in ("value", "before", "after")}
    return unpack_columns(exploded_df, **candidate_columns).drop(text_column)


def train(
    findings: DataFrame,
    *,
    dictionary: tuple[str, ...] = DICTIONARY,
    max_findings: int = 100_000,
    trees: int = 25,
    depth: int = 10,
) -> Scanner:
    """Fit the forest to labelled findings: value, before, after, path and ``is_secret``.

    Up to `max_findings` rows are sampled by hash. Rows with a null value or label are dropped, and
    other nulls become empty strings. With no negative examples, every candidate is flagged.
    """
    text_columns = [
        sanitize_text(name) for name in ("value", "before", "after", "path")
    ]
    label = col("is_secret").cast("boolean")
    sample_df = (
        findings.dropna(subset=["value", "is_secret"])
        .orderBy(xxhash64(*text_columns, label))
        .limit(max_findings)
        .select(
            _build_features(*text_columns, dictionary).alias("features"),
            label.alias("label"),
        )
    )
    with staged(sample_df) as examples:
        if examples.filter("NOT label").isEmpty():
            return Scanner(RandomForest(("1",)), dictionary)
        return Scanner(
            RandomForest.fit(examples.coalesce(1), trees=trees, depth=depth), dictionary
        )


def scan(
    docs: DataFrame,
    scanner: Scanner,
    *,
    text_column: str = "text",
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each text in full and add ``findings``, ``n_secrets`` and ``redacted`` columns.

    A finding holds the candidate's ``start`` (zero-based, in code points) and ``length``, the
    forest's ``score`` and ``is_secret`` (score >= `threshold`). It never includes the value. Null
    texts and texts without secrets are unchanged, and a null path is treated as empty. Rows are
    scanned independently. The three output columns overwrite existing columns of the same names.
    """
    original = col(text_column)
    packed_df = pack_columns(
        docs,
        original=original,
        text=sanitize_text(original),
        path=sanitize_text(path_column),
    )
    gaps = col("gaps")
    ends = col("ends")
    scores = col("scores")

    def extract_features(candidate: Column) -> Column:
        context = candidate["before"], candidate["after"], col("path")
        return _build_features(candidate["value"], *context, scanner.dictionary)

    def build_finding(value: Column, i: Column) -> Column:
        return struct(
            (ends[i] - F.length(value)).alias("start"),
            F.length(value).alias("length"),
            scores[i].alias("score"),
            (scores[i] >= threshold).alias("is_secret"),
        )

    def redact_segment(value: Column, i: Column) -> Column:
        return concat(
            when(scores[i] >= threshold, REDACTION).otherwise(value), gaps[i + 1]
        )

    segment_lengths = transform(
        "values", lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    scored_df = (
        _with_candidates(packed_df)
        .withColumn("features", transform("candidates", extract_features))
        .withColumns(
            {
                "scores": scanner.forest.votes("features"),
                "ends": prefix_sums(segment_lengths),
            }
        )
    )
    n_secrets = size(F.filter(scores, lambda score: score >= threshold))
    redacted = concat(gaps[0], array_join(transform("values", redact_segment), ""))
    return unpack_columns(
        scored_df,
        findings=transform("values", build_finding),
        n_secrets=n_secrets,
        redacted=when(n_secrets > 0, redacted).otherwise(col("original")),
    )


def redact(
    docs: DataFrame,
    scanner: Scanner,
    *,
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Replace secrets in the text column with `REDACTION`, preserving all rows and columns."""
    packed_df = pack_columns(docs, text=col(text_column), source=col(path_column))
    return unpack_columns(scan(packed_df, scanner), **{text_column: col("redacted")})


def _with_candidates(df: DataFrame) -> DataFrame:
    """Split ``text`` into candidate ``values`` and the ``gaps`` around them.

    A candidate's context is the text on either side, including other candidates. It is built from
    the adjacent segments, because a substring would rescan the text from the start for every
    candidate. Candidates are never empty, so N segments always suffice for N characters of context.
    """
    gaps = col("gaps")
    context_size = lit(_CONTEXT_CHARS)
    tails = transform(
        "values", lambda value, i: right(concat(gaps[i], value), context_size)
    )
    heads = transform(
        "values", lambda value, i: left(concat(value, gaps[i + 1]), context_size)
    )
    segments_struct = struct(tails.alias("tails"), heads.alias("heads"))

    def add_context(segments: Column) -> Column:
        def build_candidate(value: Column, i: Column) -> Column:
            lookback = least(i, context_size)
            preceding = F.slice(segments["tails"], i - lookback + 1, lookback)
            following = F.slice(segments["heads"], i + 2, context_size)
            before = right(concat_ws("", preceding, gaps[i]), context_size)
            after = left(concat_ws("", gaps[i + 1], following), context_size)
            return struct(
                value.alias("value"), before.alias("before"), after.alias("after")
            )

        return transform("values", build_candidate)

    return (
        df.withColumn("values", regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0))
        .withColumn("gaps", when(size("values") > 0, split("text", _CANDIDATE_PATTERN)))
        .withColumn("candidates", eval_once(segments_struct, add_context))
    )


def _build_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: tuple[str, ...],
) -> Column:
    length = greatest(F.length(value), lit(1))

    def compute_match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def normalize(text: Column) -> Column:
        return translate(lower(text), "_", " ")

    dictionary_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    transition_patterns = (
        r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
        "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
        r"[^\W_](?=[\W_])|[\W_](?=[^\W_])",
        r"(.)(?=\1)",
    )
    previous_token = normalize(regexp_extract(before, r"\S+[\W_]*\z", 0))
    contexts = previous_token, normalize(before), normalize(after)
    features = [
        length,
        *map(compute_match_ratio, transition_patterns),
        *map(compute_match_ratio, (r"\d", "[A-Z]", "[0-9a-f]", r"[$%<>{}()\[\]*.]")),
        compute_match_ratio(f"(?i){dictionary_pattern}"),
        value.rlike(_PROVIDER_PREFIX_PATTERN),
        *(lower(path).rlike(pattern) for pattern in _PATH_PATTERNS),
        before.rlike(r"""[:=]\s*["']?\z"""),
        *(
            context.rlike(pattern)
            for context in contexts
            for pattern in _CONTEXT_PATTERNS
        ),
    ]
    return array(*(feature.cast("double") for feature in features))
