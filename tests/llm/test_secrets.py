import random
import re

import pyarrow as pa

from cartwise.llm.secrets import BASE_RULES, find_secrets, redact_secrets
from cartwise.llm.trigrams import ALWAYS, TrigramIndex, mandatory_trigrams, trigrams_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)


def plain_scan(text):
    """Every rule over the whole text, without an index."""
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(k, a, b) for a, _, k, b in sorted(spans)]


# All credentials below are made up for the tests.
ODD = [
    None, "", "to", "token", "Token: abcdefgh", "token: short", "secret=token:abcdefghij", "passwordpassword = '12345678'", "API_KEY=\"aa/bb+cc.dd\"",
    "é😀 api-key: 1234567890 apikey:1234567890", "toſen: 12345678 toKen: 12345678", "AKIAAKIAAKIAAKIA", "AKIA0123456789 AKIA01234567890", "xAKIA0123456789AB",
    "0123456789abcdef" * 2, "0123456789abcdef" * 200 + "g", "0123456789ABCDEF" * 2, "password=" + "0123456789abcdef" * 2, "pass" + "word" * 3 + "=1234567z",
]


def test_matches_the_plain_scan(spark):
    rng = random.Random(4)
    parts = ["token", "secret", "pass", "wd", "word", "api", "_", "key", "=", ": ", '"', "'", "AKIA", "ABCD1234", "abcdef01" * 3, "é", " ", "\n"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs, BASE_RULES).collect()}
    assert got == {i: plain_scan(t) for i, t in enumerate(texts)}
    assert any(got.values()) and find_secrets(docs.where("doc_id < 0")).collect() == []


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "a token=abcdefgh1 b", 9), (1, None, None), (2, "password=" + "0123456789abcdef" * 2 + "!", 3), (3, "clean", 4)]
    rows.append((4, "x ghp_" + "a1" * 18 + " y -----BEGIN RSA PRIVATE KEY-----\nabc\n-----END RSA PRIVATE KEY-----.", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    assert sorted((r.doc_id, r.text or "", r.kind or 0) for r in redact_secrets(docs).collect()) == [
        (1, "", 0), (1, "a [assign] b", 9), (2, "[assign]!", 3), (3, "clean", 4), (4, "x [code_host] y [private_key].", 1)]


def test_hides_whole_private_keys(spark):
    # Made up for the test: no real keys.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: DES-EDE3-CBC,0A1B2C3D4E5F6071", ""]
    body = ["MIIabc+/" * 8, "QRSxyz12" * 8, "Zm9v/w=="]
    keys = [line_break.join([begin, *top, *body, *last]) for line_break in ("\n", "\r\n", r"\n", r"\r\n", r"\\n") for top in ([], headers) for last in ([end], [])]
    keys.append('\\n" +\n    "'.join([begin, *body, end]))
    docs = spark.createDataFrame([(i, f'{{"key": "{key}", "next": 1}}') for i, key in enumerate(keys)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert found == {i: '{"key": "[private_key]", "next": 1}' for i in range(len(keys))}


def test_keeps_prose_around_key_markers(spark):
    # Made up for the test: texts that only quote the marker lines.
    begin, end = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    prose = "A key file starts and ends with a marker line, and the bytes between them are base64. " * 20
    texts = [f"{begin}\n{prose}\n{end}", f"The line {begin} opens a key and {end} closes it.", f"{begin} words that follow the marker", f"Look for\n{begin}\nand read on", begin, f"{begin}\n{end}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in redact_secrets(docs).collect()} == dict(enumerate(texts))
    flat = f"key: {begin} {'MIIabc+/' * 8} {'QRSxyz12' * 8} Zm9v/w== {end} and more"
    cut = f"key: {begin}\n{'MIIabc+/' * 8}\nand more words"
    found = redact_secrets(spark.createDataFrame([(1, flat), (2, cut)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["key: [private_key] and more", "key: [private_key]\nand more words"]


def test_conditions_hold_for_every_match():
    assert mandatory_trigrams(r"[0-9a-f]{32,}") == ALWAYS
    assert trigrams_of(mandatory_trigrams("AKIA[A-Z0-9]+")) == {b"aki", b"kia"}
    assert mandatory_trigrams("(abc|de)x*") == ALWAYS
    for pattern, text in {"(abcd|efg)+h?": "xxefg", "a(?:bc|cd)ef": "acdef", "(xyz){2}q": "XYZxyzq", "^foo.bar$": "foo-bar", "x{3}y": "xxxy"}.items():
        condition = mandatory_trigrams(pattern)
        index = TrigramIndex(trigrams_of(condition))
        index.load(pa.array(["nothing", text, None]))
        assert condition != ALWAYS and index.rows(condition).tolist() == [1], pattern
