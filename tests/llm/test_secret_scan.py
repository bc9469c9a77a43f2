"""Tests for secret detection and redaction. Every credential in this file is fake."""

from hashlib import sha256

from staylens.llm.queries import secret_spans
from staylens.llm.secret_scan import find_secrets, redact_secrets
from tests.comparison import assert_rows, collect_values
from tests.llm.texts import COLLIDING_COLUMNS, TEXT, with_edge_case_rows

FAKE_SECRET = "q7!Rz2#vLx9p"

# Maps each snippet to the secret literals the scanner should detect in it.
SECRETS_BY_SNIPPET = {
    f'db_password = "{FAKE_SECRET}"': [FAKE_SECRET],
    f'{{"clientSecret": "{FAKE_SECRET}", "colour": "{FAKE_SECRET}x"}}': [FAKE_SECRET],
    f"db:\n  pwd: {FAKE_SECRET}\n  port: 5432": [FAKE_SECRET],
    f"export API_KEY={FAKE_SECRET}\n": [FAKE_SECRET],
    f"const token: string = `{FAKE_SECRET}`; config[\"passwd\"] = '{FAKE_SECRET}'": [
        FAKE_SECRET,
        FAKE_SECRET,
    ],
    f'<password>{FAKE_SECRET}</password><add key="ApiKey" value="{FAKE_SECRET}"/>': [
        FAKE_SECRET,
        FAKE_SECRET,
    ],
    f"- name: DB_PASSWORD\n  value: {FAKE_SECRET}": [FAKE_SECRET],
    f"define('DB_PASSWORD', '{FAKE_SECRET}'); user.setPassword(\"{FAKE_SECRET}\")": [
        FAKE_SECRET,
        FAKE_SECRET,
    ],
    f'#define SECRET "{FAKE_SECRET}"\nurl = "db://me:{FAKE_SECRET}@host/x"': [
        FAKE_SECRET,
        FAKE_SECRET,
    ],
    f'connection = "Server=x;Password={FAKE_SECRET};Port=1"': [FAKE_SECRET],
    f'a = "{FAKE_SECRET}"\nb := a\nunused = "{FAKE_SECRET}y"\nlogin(password=b)': [
        FAKE_SECRET
    ],
    'head = "q7!R"\ntail = head + "z2#v"\ntail += "Lx9p"\nsecret = tail': [
        "q7!R",
        "z2#v",
        "Lx9p",
    ],
    f'P={FAKE_SECRET}\nTOKEN="v1-${{P}}"': [FAKE_SECRET, "v1-"],
    f'password = os.getenv("DB", "{FAKE_SECRET}")\npwd = os.environ.get("DB") or "{FAKE_SECRET}"': [
        FAKE_SECRET,
        FAKE_SECRET,
    ],
    f'val pwd = given ?: "{FAKE_SECRET}"\nlet secret = given ?? "{FAKE_SECRET}"': [
        FAKE_SECRET,
        FAKE_SECRET,
    ],
    f"login --user me --password {FAKE_SECRET} --token --verbose2": [FAKE_SECRET],
    f"ENV DB_PASSWORD {FAKE_SECRET}": [FAKE_SECRET],
    f"Authorization: Bearer {FAKE_SECRET * 3}": [FAKE_SECRET * 3],
    f"private_key: |\n  {FAKE_SECRET}\n  {FAKE_SECRET}\nport: 1": [
        f"{FAKE_SECRET}\n  {FAKE_SECRET}"
    ],
    f"run: |\n  cd app\n  PASSWORD={FAKE_SECRET}": [FAKE_SECRET],
    f'pwd =\n  "{FAKE_SECRET}"\n{{"secret":\n  "{FAKE_SECRET}"}}\n<token>\n  {FAKE_SECRET}\n</token>': [
        FAKE_SECRET
    ]
    * 3,
    f'var dbPwd string = "{FAKE_SECRET}"\npwd <- "{FAKE_SECRET}"\ntoken: str | None = "{FAKE_SECRET}"': [
        FAKE_SECRET
    ]
    * 3,
    f'pwd = new String("{FAKE_SECRET}"); secret = base64.b64decode("{FAKE_SECRET}")': [
        FAKE_SECRET,
        FAKE_SECRET,
    ],
    f'pwd = copy = other = "{FAKE_SECRET}"': [FAKE_SECRET],
    f'a = b = "{FAKE_SECRET}"\nsecret = a': [FAKE_SECRET],
    f'user, pwd = "{FAKE_SECRET}u", "{FAKE_SECRET}"\n  token, port := "{FAKE_SECRET}", 80': [
        FAKE_SECRET,
        FAKE_SECRET,
    ],
    f'const [secret, host] = ["{FAKE_SECRET}", "{FAKE_SECRET}h"];\nvar user, pwd = "{FAKE_SECRET}";': [
        FAKE_SECRET,
        FAKE_SECRET,
    ],
    f'api_keys = [\n  "{FAKE_SECRET}",\n  "none",\n  "{FAKE_SECRET}2",\n]': [
        FAKE_SECRET,
        f"{FAKE_SECRET}2",
    ],
    f"passwords:\n  - {FAKE_SECRET}\n  - '{FAKE_SECRET}2'\nhosts:\n  - {FAKE_SECRET}h": [
        FAKE_SECRET,
        f"{FAKE_SECRET}2",
    ],
    f'login = ("{FAKE_SECRET}u", "{FAKE_SECRET}")\npwd = login[1]': [FAKE_SECRET],
    f'$db = ["pwd" => "{FAKE_SECRET}"]\nlet db = ["pwd": "{FAKE_SECRET}"]\nenv:\n - PWD={FAKE_SECRET}': [
        FAKE_SECRET
    ]
    * 3,
    f'a = "{FAKE_SECRET}"\npwd = a = read()\nPASSWORD= HOST={FAKE_SECRET}': [],
    'tokens = ["tokenization", "splits", "words"]\nmax_tokens = 4096': [],
    'class Token:\n    """Lexeme."""\npassword = getpass("Password2?")\npwd = form.get("p1")': [],
    f'a = "{FAKE_SECRET}"\na = read()\npassword = a': [],
    'password = os.environ["X9"]\ntoken = args.token2\nsecret = user_input': [],
    f'password = "changeme123"\npassword_file = "{FAKE_SECRET}"\nif password == "{FAKE_SECRET}":': [],
    "secret: |\n  Ask your administrator\n  beforehand for it": [],
    'The secret: never give up. password = "Please enter it again"\nkey = "title"': [],
}


def collect_findings(table, texts) -> list[list[dict]]:
    scanned = find_secrets(table(TEXT, enumerate(texts)))
    return collect_values(scanned.orderBy("doc_id").select("secrets"))


def test_detects_literals_that_flow_into_sensitive_names(table):
    actual = {
        text: [
            text[finding["start"] : finding["end"]]
            for finding in findings
            if finding["kind"] == "literal"
        ]
        for text, findings in zip(
            SECRETS_BY_SNIPPET, collect_findings(table, SECRETS_BY_SNIPPET)
        )
    }
    assert actual == SECRETS_BY_SNIPPET


def test_patterns_enforce_min_length_and_return_code_point_spans(table):
    cases = {
        '😀 Api_Key\' = "0123456789abcdef"': [("assign", 2, 30), ("hex", 14, 30)],
        "token:abcdefghijk token:abcdefghijkl": [("assign", 18, 36)],
        "token=token=abcdefghijkl ſecret=abcdefghijkl": [("assign", 0, 24)],
        f"AKIA{'Z' * 13} AKIA{'0' * 16}": [("access", 18, 38), ("hex", 22, 38)],
        "0" * 15 + "A" + "f" * 15: [],
    }
    actual = [
        [
            (finding["kind"], finding["start"], finding["end"])
            for finding in findings
            if finding["kind"] != "literal"
        ]
        for findings in collect_findings(table, cases)
    ]
    assert actual == list(cases.values())


def test_scans_long_and_exponentially_expanding_sources_completely(table):
    prefix = f'a = "{FAKE_SECRET}"\n'
    fillers = [
        "a = a + a\n",
        "b=",
        "b:",
        'b="',
        "b = c + ",
        "(",
        "b=(((",
        "b: |\n  ",
        "--b ",
    ]
    fillers += ["b = ", "b, c = d,\n", "b, ", 'b = ["c", ', "b:\n- c\n- "]
    texts = [prefix + filler * 20_000 + ";\npassword = a" for filler in fillers]
    assert [
        [finding["start"] for finding in findings]
        for findings in collect_findings(table, texts)
    ] == [[5]] * len(texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(cluttered):
    unredacted = f'é token = "{"3fa9" * 10}" and x = "{FAKE_SECRET}"; pwd = x'
    redacted = 'é token = "[SECRET]" and x = "[SECRET]"; pwd = x'
    rows = with_edge_case_rows([(1, unredacted), (2, redacted)])
    passthrough_values = ["mine"] * len(COLLIDING_COLUMNS)
    expected = [
        (doc_id, redacted if text == unredacted else text, *passthrough_values)
        for doc_id, text in rows
    ]
    assert_rows(redact_secrets(cluttered(TEXT, rows)), expected)


def test_digest_uses_assignment_span_starting_at_keyword(spark, table, tmp_path):
    rows = [(1, "é TOKEN: 0123456789abcdef"), (2, None)]
    table(TEXT, rows).write.parquet(f"{tmp_path}/documents.parquet")
    digests = [sha256(spans).hexdigest() for spans in (b"assign:2:25,hex:9:25", b"")]
    actual = secret_spans(spark, tmp_path).drop("spans")
    assert_rows(actual, [(1, 1, 0, 1, digests[0]), (2, 0, 0, 0, digests[1])])
