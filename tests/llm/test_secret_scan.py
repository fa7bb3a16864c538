"""All credentials in this module are synthetic, derived from hashes of small integers."""

import base64
import hashlib
import re

import pytest

from tallylake.llm import defaults, queries, secret_scan
from tallylake.llm.starter_findings import generate_synthetic_findings
from tests.comparison import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import to_multiset, frame, prose

FILES_DDL = "doc_id long, text string, source string"
FINDINGS_DDL = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX_TOKEN = hashlib.sha1(b"1").hexdigest()
ALPHANUMERIC_TOKEN = re.sub(
    r"\W", "", base64.b64encode(hashlib.sha512(b"2").digest()).decode()
)

SECRETS = [
    ("password={}", HEX_TOKEN[:18]),
    ('token = "{}"', HEX_TOKEN),
    ("SERVICE_API_KEY: {}", ALPHANUMERIC_TOKEN[:32]),
    ("use {} to log in", "AKIA" + ALPHANUMERIC_TOKEN[:16].upper()),
    ("{}", "ghp_" + ALPHANUMERIC_TOKEN[:36]),
    ("mysql://root:{}@localhost/x", ALPHANUMERIC_TOKEN[:14]),
    (
        "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END",
        f"{ALPHANUMERIC_TOKEN[:64]}\n{ALPHANUMERIC_TOKEN[10:70]}==",
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN}",
    f"sha1: {HEX_TOKEN}",
    "card 4000123412341234",
    "password=your_password_here",
    "token: ${ACCESS_TOKEN}",
    "call getDefaultSessionManager first",
    "request_id=123e4567-e89b-12d3-a456-426614174000",
]


@pytest.fixture(scope="module")
def scanner(spark) -> secret_scan.Scanner:
    return defaults.secret_scanner(spark)


def scan_texts(spark, scanner, texts: list[str], path: str = "web") -> list:
    docs = frame(
        spark, [(doc_id, text, path) for doc_id, text in enumerate(texts)], FILES_DDL
    )
    return sorted(secret_scan.scan(docs, scanner).collect())


def test_secrets_are_located_and_redacted(spark, scanner):
    templates = [
        f"{prose(i, 20)} 👀 {template} {prose(-i, 20)}"
        for i, (template, _) in enumerate(SECRETS)
    ]
    texts = [template.format(value) for template, (_, value) in zip(templates, SECRETS)]
    for row, template, (_, value) in zip(
        scan_texts(spark, scanner, texts), templates, SECRETS
    ):
        [finding] = row.findings
        assert (row.text[finding.start :][: finding.length], finding.is_secret) == (
            value,
            True,
        )
        assert (row.n_secrets, row.redacted) == (1, template.format("[SECRET]"))


def test_false_positive_candidates_are_not_redacted(spark, scanner):
    texts = [f"{prose(3, 9)} {line} {prose(4, 9)}" for line in NON_SECRETS]
    for row in scan_texts(spark, scanner, texts):
        assert ([finding.is_secret for finding in row.findings], row.redacted) == (
            [False],
            row.text,
        )


def test_context_matches_source_text_including_adjacent_candidates(spark):
    texts = [
        f"DATABASE_PASSWORD={HEX_TOKEN}",
        f"👀 {HEX_TOKEN[:16]} é {ALPHANUMERIC_TOKEN[:16]}={HEX_TOKEN[:20]},{HEX_TOKEN} {prose(1, 30)} {ALPHANUMERIC_TOKEN}",
        "://a:bcde@" * 50,
    ]
    docs = frame(spark, enumerate(texts)).selectExpr("*", "'web' AS source")
    scanned_rows = secret_scan.scan(
        docs, secret_scan.train(frame(spark, [], FINDINGS_DDL))
    ).collect()
    spans = [
        (row.text, f.start, f.start + f.length)
        for row in scanned_rows
        for f in row.findings
    ]
    assert len(spans) == 2 + 5 + 50
    candidates_df = secret_scan.extract_candidates(docs).select(
        "before", "value", "after"
    )
    assert to_multiset(candidates_df) == to_multiset(
        (text[:start][-40:], text[start:end], text[end:][:40])
        for text, start, end in spans
    )


def test_long_variable_names_are_preserved_and_used_as_context(spark, scanner):
    cases = [
        (
            "AWS_SECRET_ACCESS_KEY={}",
            f"{ALPHANUMERIC_TOKEN[:13]}/{ALPHANUMERIC_TOKEN[13:39]}",
        ),
        ("DATABASE_PASSWORD={}", HEX_TOKEN[:32]),
        ('export MAILER_WEBHOOK_TOKEN="{}"', ALPHANUMERIC_TOKEN[:24]),
        ("PAYMENT_GATEWAY_SECRET: {}", HEX_TOKEN),
        ("billingServicePassword = '{}'", HEX_TOKEN[:20]),
        (
            "BACKUP_STORAGE_KEY={0}\nREPLICATION_PASSWORD={0}\nSMTP_RELAY_PASSWORD={0}",
            HEX_TOKEN[:24],
        ),
        (
            f"LAST_COMMIT_HASH={HEX_TOKEN[:16]}\npassword={{}}\nREQUEST_CACHE_SIZE=20",
            HEX_TOKEN[8:],
        ),
        (f"RELEASE_COMMIT_HASH={HEX_TOKEN}", ""),
        ("DATABASE_PASSWORD=your_password_here", ""),
    ]
    rows = scan_texts(
        spark, scanner, [template.format(value) for template, value in cases]
    )
    assert [row.redacted for row in rows] == [
        template.format("[SECRET]") for template, _ in cases
    ]


def test_file_path_affects_classification(spark, scanner):
    config_secret_count, fixture_secret_count = (
        scan_texts(spark, scanner, ['password = "Admin123!"'], path)[0].n_secrets
        for path in ("config/live.ini", "tests/fixtures/user.py")
    )
    assert (config_secret_count, fixture_secret_count) == (1, 0)


def test_accuracy_on_held_out_findings(spark, scanner):
    holdout_df = generate_synthetic_findings(spark, 1500, seed=1).selectExpr(
        "concat(before, value, after) AS text", "path AS source", "is_secret"
    )
    predictions_df = secret_scan.scan(holdout_df, scanner)
    assert (
        predictions_df.selectExpr("avg(int(is_secret = (n_secrets > 0)))").first()[0]
        > 0.96
    )


def test_redacts_thousands_of_secrets_in_long_text(spark, scanner):
    values = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(3000)]
    [row] = scan_texts(
        spark, scanner, [" ".join(f"{prose(1, 20)} secret={v}" for v in values)]
    )
    assert [row.text[f.start : f.start + f.length] for f in row.findings] == values
    assert row.redacted == " ".join([f"{prose(1, 20)} secret=[SECRET]"] * 3000)


@pytest.mark.parametrize("rows", [[], corpus.EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_preserves_edge_case_rows_and_colliding_columns(spark, scanner, rows):
    docs = corpus.add_colliding_columns(
        frame(spark, corpus.make_documents(rows), corpus.DOCUMENTS_DDL)
    )
    redacted_df = secret_scan.redact(docs, scanner)
    assert redacted_df.columns == docs.columns and to_multiset(
        redacted_df
    ) == to_multiset(docs)
    corpus.assert_colliding_columns_preserved(secret_scan.scan(docs, scanner).collect())


def test_scanner_learns_from_custom_labels(spark):
    names = ("build_token", "login_token")
    texts = [
        (i, f"{'public ' * (1 - i % 2)}{names[i % 2]}={HEX_TOKEN[i % 9 :]}")
        for i in range(60)
    ]
    labeled_df = secret_scan.extract_candidates(frame(spark, texts)).selectExpr(
        "value",
        "before",
        "after",
        "string(NULL) AS path",
        "doc_id % 2 = 0 AS is_secret",
    )
    custom_scanner = secret_scan.train(labeled_df, trees=9)
    scanned_rows = scan_texts(spark, custom_scanner, [text for _, text in texts[:2]])
    assert [row.n_secrets for row in scanned_rows] == [1, 0]


@pytest.mark.parametrize(
    ("findings", "secrets"),
    [
        ([], 1),
        ([(None, "", "", "", False), ("x", "", "", "", None)], 1),
        ([("x", None, None, None, False)], 0),
    ],
)
def test_handles_empty_or_single_class_training_data(spark, findings, secrets):
    trained_scanner = secret_scan.train(frame(spark, findings, FINDINGS_DDL), trees=3)
    assert (
        scan_texts(spark, trained_scanner, [f"commit {HEX_TOKEN}"])[0].n_secrets
        == secrets
    )


def test_query_redacts_only_credentials(spark, scanner, monkeypatch):
    monkeypatch.setattr(defaults, "secret_scanner", lambda _: scanner)
    result_df = queries.secret_findings(spark, corpus.get_sample_folder())
    corpus.assert_native_plan(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    docs = defaults.read_table(spark, corpus.get_sample_folder(), "documents").collect()
    secret_pattern = re.compile(
        r'(?<=password=)\w+|(?<=token = ")\w+|\bAKIA[A-Z0-9]{16}\b'
    )
    expected = {doc.doc_id: secret_pattern.sub("[SECRET]", doc.text) for doc in docs}
    assert [
        row.doc_id
        for row in result_df.collect()
        if row.redacted != expected[row.doc_id]
    ] == []
    assert any("[SECRET]" in text for text in expected.values())
