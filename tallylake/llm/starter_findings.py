"""Synthetic labelled findings to train the secret scanner until a team has reviewed its own.

Each example combines a value type, a line template and a file path. All values are generated from
hashes; none is a real credential. The lines go through the scanner's own candidate extraction, so
the findings have exactly the same form as those seen at inference time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    base64,
    col,
    concat,
    concat_ws,
    format_string,
    initcap,
    left,
    lit,
    pmod,
    printf,
    regexp_replace,
    reverse,
    sha2,
    struct,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tallylake.llm.secret_scan import DICTIONARY, extract_candidates

# Line templates that present the value as a credential, an identifier, an example or neutral text.
# The second format argument is a prefix for long variable names, and the third is the setting on
# the preceding line.
_CREDENTIAL_TEMPLATES = (
    "password=%s",
    "passwd: %s",
    'db_password = "%s"',
    "access_token=%s",
    "token: '%s'",
    '"api_key": "%s"',
    "export SECRET_KEY=%s",
    'client_secret = "%s"',
    "Authorization: Bearer %s",
    "postgres://admin:%s@db.internal/shop",
    "%2$s_PASSWORD=%1$s",
    "%2$s_ACCESS_KEY=%1$s",
    '%2$s_SECRET: "%1$s"',
    "%3$s\n%2$s_TOKEN=%1$s",
    "%3$s\npassword=%1$s",
)
_IDENTIFIER_TEMPLATES = (
    "commit %s",
    "sha256: %s",
    "md5=%s",
    'checksum = "%s"',
    '"request_id": "%s"',
    '"integrity": "%s"',
    "order number %s",
    "cache_key=%s",
    "public_key: %s",
    "the password form broke in revision %s",
    "%2$s_CHECKSUM=%1$s",
    "%2$s_PUBLIC_KEY=%1$s",
    "%3$s\n%2$s_ID=%1$s",
    "%3$s\ndigest: %1$s",
)
_SAMPLE_TEMPLATES = (
    "example token: %s",
    'dummy_password = "%s"',
    "api_key=%s # a fake one",
)
_PROSE_TEMPLATES = ("%s", "(%s)", "see %s.", "\n%s\n", "name: %s", 'title = "%s"')
_PRIVATE_KEY_TEMPLATES = ("-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----",)
_SERVICE_NAMES = (
    "db",
    "app",
    "cloud",
    "kafka",
    "postgres",
    "analytics",
    "warehouse",
    "production",
)
_SETTINGS = (
    "CACHE_SIZE=64",
    "CLIENT_ID=7",
    "HASH_ROUNDS=12",
    "USE_AUTH=1",
    "TOKEN_TTL=60",
)
_FILLERS = (
    "",
    "and then we ran",
    "Hello,\n",
    "as agreed on Monday",
    "für den Zugang",
    "}\n",
)
_PLACEHOLDERS = (
    "your_api_key_here",
    "changeme",
    "xxxxxxxxxxxxxxxx",
    "********",
    "${DB_PASSWORD}",
    "{{secret}}",
    "<insert-token>",
    "os.environ.get(name)",
    "[REDACTED]",
    "[SECRET]",
    "0000000000000000",
    "required",
)
_SETTINGS_PATHS = (".env", "deploy/values.yaml", "app/settings.py", "config/prod.json")
_SAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md", "examples/client.js")
_PLAIN_PATHS = ("", "web", "forum/thread", "src/main.go", "package-lock.json", "go.sum")
_ALL_PATHS = _SETTINGS_PATHS + _SAMPLE_PATHS + _PLAIN_PATHS

_RANDOM_VALUE_KINDS = ("hex", "letters", "base64", "uuid")
# Each case is (is_secret, value kinds, line templates, file paths).
_CASES = (
    (True, _RANDOM_VALUE_KINDS, _CREDENTIAL_TEMPLATES, _ALL_PATHS),
    (True, ("hex", "letters", "digits"), _CREDENTIAL_TEMPLATES, _ALL_PATHS),
    (True, ("chosen",), _CREDENTIAL_TEMPLATES, _SETTINGS_PATHS + _PLAIN_PATHS),
    (True, ("issued",), _CREDENTIAL_TEMPLATES + _PROSE_TEMPLATES, _ALL_PATHS),
    (True, ("issued",), _PROSE_TEMPLATES, _ALL_PATHS),
    (True, ("letters", "base64"), _PROSE_TEMPLATES, _SETTINGS_PATHS),
    (True, ("key_body",), _PRIVATE_KEY_TEMPLATES, _ALL_PATHS),
    (False, ("placeholder", "identifier"), _CREDENTIAL_TEMPLATES, _ALL_PATHS),
    (False, ("chosen",), _CREDENTIAL_TEMPLATES, _SAMPLE_PATHS),
    (False, (*_RANDOM_VALUE_KINDS, "digits"), _IDENTIFIER_TEMPLATES, _ALL_PATHS),
    (False, _RANDOM_VALUE_KINDS, _SAMPLE_TEMPLATES, _ALL_PATHS),
    (False, ("hex", "uuid", "digits"), _PROSE_TEMPLATES, _ALL_PATHS),
    (False, ("identifier", "shouting"), _PROSE_TEMPLATES, _ALL_PATHS),
    (False, ("letters", "base64"), _PROSE_TEMPLATES, _SAMPLE_PATHS + _PLAIN_PATHS),
)


def generate_synthetic_findings(
    spark: SparkSession, num_lines: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate `num_lines` synthetic lines and extract their labelled findings.

    Returns the columns ``path``, ``is_secret``, ``value``, ``before`` and ``after``.
    """
    row_seed = concat_ws("/", lit(seed), "id")
    hashes = spark.range(0, num_lines, numPartitions=1).select(
        sha2(row_seed, 256).alias("digest"),
        base64(unhex(sha2(row_seed, 384))).alias("noise"),
    )
    name_prefix = upper(
        concat_ws(
            "_",
            _choose_by_hash("owner", _SERVICE_NAMES),
            _choose_by_hash("purpose", DICTIONARY),
        )
    )
    setting = _choose_by_hash("setting", _SETTINGS)
    cases = [
        struct(
            lit(is_secret).alias("is_secret"),
            _choose_by_hash("line", templates).alias("form"),
            _choose_by_hash("kind", list(map(col, value_kinds))).alias("value"),
            _choose_by_hash("path", paths).alias("path"),
        )
        for is_secret, value_kinds, templates, paths in _CASES
    ]
    sampled = hashes.withColumns(_generate_values()).select(
        "digest", _choose_by_hash("case", cases).alias("case")
    )
    line = printf("case.form", "case.value", name_prefix, setting)
    text = concat_ws(
        " ",
        _choose_by_hash("opening", _FILLERS),
        line,
        _choose_by_hash("ending", _FILLERS),
    )
    texts = sampled.select(
        "case.path", "case.is_secret", name_prefix.alias("stem"), text.alias("text")
    )
    # Long variable names are also extracted as candidates but are never secrets. Drop them from
    # the positive examples so the model learns them from the negative ones.
    is_secret_variable_name = col("is_secret") & col("value").startswith(col("stem"))
    return extract_candidates(texts).filter(~is_secret_variable_name).drop("stem")


def _generate_values() -> dict[str, Column]:
    """Build a column expression for each kind of synthetic value."""
    digest = col("digest")
    random_base64 = col("noise")
    letters = translate(random_base64, "+/", "kR")
    digits = translate(digest, "abcdef", "135790")
    word1, word2, word3 = (_choose_by_hash(f"word {n}", DICTIONARY) for n in range(3))

    def take_prefix(characters: Column, min_length: int, max_length: int) -> Column:
        return left(
            characters, min_length + _hash_bucket("length", max_length - min_length + 1)
        )

    service_tokens = [
        format_string("AKIA%.16s", upper(letters)),
        format_string("AIza%.35s", letters),
        format_string("ghp_%.36s", letters),
        format_string("sk_live_%.24s", letters),
        format_string("sk-%.40s", digest),
        format_string("xoxb-%.12s-%.24s", digits, letters),
        format_string("eyJ%.20s.eyJ%s.%.43s", letters, reverse(letters), letters),
    ]
    identifiers = [
        concat(word1, initcap(word2), initcap(word3), take_prefix(digits, 0, 1)),
        upper(concat_ws("_", word1, word2, word3)),
        format_string("%s/%s/v2/%s", word1, word2, word3),
        format_string("%s.%s_%s", word1, word2, word3),
        format_string("%s-%s-2024-03-%.2s", word1, word2, digits),
    ]
    return {
        "hex": take_prefix(digest, 10, 64),
        "letters": take_prefix(letters, 10, 48),
        "base64": concat(take_prefix(random_base64, 22, 62), lit("==")),
        "uuid": regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "digits": take_prefix(digits, 16, 24),
        "chosen": concat(
            initcap(word1),
            take_prefix(digits, 2, 4),
            _choose_by_hash("mark", ("!", "#", "?")),
        ),
        "issued": _choose_by_hash("service", service_tokens),
        "key_body": concat_ws(
            "\n", array_repeat(random_base64, 1 + _hash_bucket("length", 8))
        ),
        "placeholder": _choose_by_hash("placeholder", _PLACEHOLDERS),
        "identifier": _choose_by_hash("style", identifiers),
        "shouting": take_prefix(
            translate(digest, "0123456789abcdef", "AEEIOUCDHLMNRSTX"), 16, 32
        ),
    }


def _hash_bucket(salt: str, num_buckets: int) -> Column:
    return pmod(xxhash64("digest", lit(salt)), lit(num_buckets)).cast("int")


def _choose_by_hash(salt: str, choices: Sequence[Column | str]) -> Column:
    return array(*map(lit, choices))[_hash_bucket(salt, len(choices))]
