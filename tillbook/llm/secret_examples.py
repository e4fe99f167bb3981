"""Synthetic labelled findings to bootstrap the secret classifier before any are reviewed by hand.

All values are fake: they are derived from the row id and only mimic credential formats.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.secret_features import DICTIONARY

SECRET_CONTEXTS = [
    'token = "',
    "API_KEY=",
    "password: ",
    '"client_secret": "',
    "Authorization: Bearer ",
    "db_passwd='",
    "the access token is ",
    "postgres://app:",
    "secret_access_key = ",
]
BENIGN_CONTEXTS = [
    'commit = "',
    "sha256: ",
    "request_id=",
    '"etag": "',
    "checksum ",
    "uuid = '",
    "revision is ",
]
NEUTRAL_CONTEXTS = [
    "as shown in ",
    "and the ",
    "| ",
    "",
    "Note: ",
    'name = "',
    "see ",
    "mode=",
]
EXAMPLE_CONTEXTS = ['dummy token = "', "example password: ", "a fake API_KEY="]

NEUTRAL_PATHS = ["src/app.py", "web", "", "notes/todo.txt", "deploy/run.sh"]
SECRET_PATHS = [".env", "config/secrets.yml", "home/credentials"]
EXAMPLE_PATHS = ["tests/test_login.py", "docs/setup.md", "examples/client.js"]

PLACEHOLDERS = [
    "your_api_key_here",
    "changeme",
    "${ACCESS_TOKEN}",
    "<insert-token>",
    "REPLACE_WITH_SECRET",
    "{{password}}",
    "[REDACTED]",
    "os.environ.get",
    "required",
    "undefined",
]
SYLLABLES = "an ber ch con de eau en er ge heit ing is la ment nd ou ra sch st th tion un".split()


def generate_synthetic_findings(
    spark: SparkSession, rows_per_case: int = 600
) -> DataFrame:
    """Generate deterministic findings with `path`, `before`, `value`, `after` and `is_secret`."""
    general_contexts = SECRET_CONTEXTS + BENIGN_CONTEXTS + NEUTRAL_CONTEXTS
    all_paths = NEUTRAL_PATHS + SECRET_PATHS + EXAMPLE_PATHS
    cases = [
        ("service_key", general_contexts, all_paths, True),
        ("random_value", SECRET_CONTEXTS, all_paths, True),
        ("password", SECRET_CONTEXTS, all_paths, True),
        ("random_value", NEUTRAL_CONTEXTS, SECRET_PATHS, True),
        ("random_value", NEUTRAL_CONTEXTS, NEUTRAL_PATHS + EXAMPLE_PATHS, False),
        ("random_value", BENIGN_CONTEXTS, all_paths, False),
        ("random_value", EXAMPLE_CONTEXTS, NEUTRAL_PATHS + SECRET_PATHS, True),
        ("random_value", EXAMPLE_CONTEXTS, EXAMPLE_PATHS, False),
        ("password", NEUTRAL_CONTEXTS, NEUTRAL_PATHS, False),
        ("placeholder", general_contexts, all_paths, False),
        ("identifier", general_contexts, all_paths, False),
        ("long_word", general_contexts, all_paths, False),
    ]
    findings = [
        F.struct(
            _choose_by_hash(paths, f"path {i}").alias("path"),
            _choose_by_hash(contexts, f"before {i}").alias("before"),
            F.col(value_col).alias("value"),
            _choose_by_hash(['"', "", " and so on", "\n"], f"after {i}").alias("after"),
            F.lit(is_secret).alias("is_secret"),
        )
        for i, (value_col, contexts, paths, is_secret) in enumerate(cases)
    ]
    digest = F.sha2(F.col("id").cast("string"), 384)
    df = spark.range(rows_per_case, numPartitions=1).withColumn("hex", digest)
    df = df.withColumn("base64", F.base64(F.unhex("hex")))
    df = df.withColumn("mixed", F.translate("base64", "+/", "xQ"))
    return df.withColumns(
        _generate_random_values() | _generate_word_based_values()
    ).select(F.inline(F.array(findings)))


def _generate_random_values() -> dict[str, Column]:
    def build_key(prefix: str, characters: Column, length: int) -> Column:
        return F.concat(F.lit(prefix), F.left(characters, F.lit(length)))

    hexadecimal = F.col("hex")
    alnum = F.col("mixed")
    base64 = F.col("base64")
    length = _choose_by_hash([16, 20, 24, 32, 40, 48, 64], "length")
    uuid = F.regexp_replace(
        hexadecimal, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    encodings = (
        hexadecimal,
        hexadecimal,
        F.upper(hexadecimal),
        alnum,
        F.lower(alnum),
        base64,
    )
    service_keys = [
        build_key("AKIA", F.upper(alnum), 16),
        build_key("ghp_", alnum, 36),
        build_key("sk_live_", alnum, 24),
        build_key("sk-", alnum, 48),
        build_key("xoxb-", hexadecimal, 40),
        build_key("AIza", alnum, 35),
        build_key("eyJ", F.repeat(alnum, 3), 150),
        build_key("-----BEGIN PRIVATE KEY-----\n", F.repeat(base64, 9), 500),
    ]
    return {
        "service_key": _choose_by_hash(service_keys, "service"),
        "random_value": _choose_by_hash(
            [uuid, *(F.left(text, length) for text in encodings)], "form"
        ),
    }


def _generate_word_based_values() -> dict[str, Column]:
    def sample(choices: Sequence[str], count: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), count), lambda i: _choose_by_hash(choices, i)
        )

    words = sample(DICTIONARY, _choose_by_hash([2, 3, 4, 5], "words"))
    word = F.array_join(
        sample(SYLLABLES, _choose_by_hash([4, 6, 9, 10, 12, 20], "syllables")), ""
    )
    number = F.pmod(F.xxhash64("id"), F.lit(10_000)).cast("string")
    passwords = [
        F.concat(
            F.initcap(F.left(word, F.lit(7))),
            number,
            _choose_by_hash(["!", "#", "", "$"], "sign"),
        ),
        F.left(
            F.translate("base64", "+/abc", "!#$%&"),
            _choose_by_hash([10, 12, 14], "short"),
        ),
    ]
    identifiers = [
        F.array_join(F.transform(words, lambda part: F.initcap(part)), ""),
        F.upper(F.array_join(words, "_")),
        F.concat_ws("-", words, number),
        *(F.array_join(words, separator) for separator in "_./"),
    ]
    filler = F.repeat(
        _choose_by_hash(list("xX0*-_"), "filler"),
        _choose_by_hash([8, 20, 32, 40], "fill"),
    )
    return {
        "password": _choose_by_hash(passwords, "password"),
        "placeholder": _choose_by_hash(
            [filler, _choose_by_hash(PLACEHOLDERS, "text")], "placeholder"
        ),
        "identifier": _choose_by_hash(identifiers, "style"),
        "long_word": _choose_by_hash([word, F.upper(word), F.initcap(word)], "case"),
    }


def _choose_by_hash(choices: Sequence, salt: str | Column) -> Column:
    """Pick one of `choices` deterministically by hashing the row id with `salt`."""
    index = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(choices)))
    return F.get(F.array(*map(F.lit, choices)), index.cast("int"))
