"""Candidate patterns and feature extraction for secret scanning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a private key block, a password in a URL, an assigned value, or any long token.
CANDIDATE_PATTERN = r"""(?x) (?<![\w+/-]) (?:
    -----BEGIN[A-Z\ ]{1,20}PRIVATE\ KEY----- [^-]++ -----END[A-Z\ ]{1,20}PRIVATE\ KEY-----
  | (?<=:) [^\s:@/"']{4,200}+ (?=@)
  | (?=[^\s"'=,;()]{8}) (?<=[=:][\ \t]{0,3}["']?) (?!//) [^\s"'=,;()]++ ={0,2}
  | [\w+/-]{20,}+ (?:\.[\w-]{10,}+){0,2} ={0,2}
)"""

# Size of the context window on each side of a candidate, in characters.
CONTEXT_CHARS = 48

# Documented key prefixes of well-known services.
KEY_PREFIX_PATTERN = (
    r"^(-----BEGIN|A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abprs]-"
    r"|AIza|eyJ|npm_|hf_)"
)

# Words that are common in identifiers, paths and placeholders, but not in random keys.
DICTIONARY = """
    access account admin api application auth build cache change client config connection content
    create data default description development dummy enable environment example factory false file
    from get handler here http image index insert international key library local main manager
    message name none null object page password path placeholder private production public redacted
    replace request resource response sample secret server service session set source static string
    test text token true type update user util value version with your
""".split()

# Names that indicate a credential, and names that indicate a benign random value.
SECRET_NAME_PATTERN = (
    r"secret|token|passw(or)?d|pwd|credentials?|bearer|authorization|(api|[\W_])key"
)
BENIGN_NAME_PATTERN = (
    r"sha\d*|md5|hash|commit|checksum|digest|etag|uuid|integrity|revision|[\W_]id"
)

EXAMPLE_WORD_PATTERN = r"\b(example|sample|dummy|fake|placeholder|mock)\b(?!\.\w)"
EXAMPLE_PATH_PATTERN = (
    r"(^|[\W_])(tests?|examples?|samples?|docs?|fixtures?|mocks?|lock)($|[\W_])"
)
SECRET_PATH_PATTERN = r"\.env|secret|credential|\.pem$|\.npmrc|\.netrc|id_rsa"

# Each match is a run of one character class, so the match count measures class transitions.
CHAR_CLASS_RUN_PATTERN = r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
VOWEL_CONSONANT_PAIR_PATTERN = (
    r"(?i)[aeiouy](?=[b-df-hj-np-tv-xz])|[b-df-hj-np-tv-xz](?=[aeiouy])"
)


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a feature vector from a non-empty candidate `value`, its context and its file path."""
    length = F.length(value)
    before = F.concat(F.lit(" "), F.lower(F.right(before, F.lit(CONTEXT_CHARS))))
    after = F.lower(F.left(after, F.lit(CONTEXT_CHARS)))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    length_and_format = [
        length,
        value.rlike(KEY_PREFIX_PATTERN),
        value.rlike(r"^[\p{XDigit}-]+\W*$"),
    ]
    char_ratios = [match_rate("[0-9]"), match_rate("[A-Z]"), match_rate("[^a-zA-Z0-9]")]
    transitions = [
        match_rate(CHAR_CLASS_RUN_PATTERN),
        match_rate(VOWEL_CONSONANT_PAIR_PATTERN),
        match_rate(r"(.)(?=\1)"),
    ]
    coverage = [
        1 - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")) / length
    ]
    path_flags = [
        F.lower(path).rlike(EXAMPLE_PATH_PATTERN),
        F.lower(path).rlike(SECRET_PATH_PATTERN),
    ]
    context_flags = [
        before.rlike(rf"({SECRET_NAME_PATTERN})(\W+is)?\W*$|://[^\s:/]+:$"),
        before.rlike(rf"({BENIGN_NAME_PATTERN})(\W+is)?\W*$"),
        before.rlike(r"[=:]\W*$"),
        F.concat_ws(" ", before, after).rlike(EXAMPLE_WORD_PATTERN),
    ]
    columns = (
        length_and_format
        + char_ratios
        + transitions
        + coverage
        + path_flags
        + context_flags
    )
    return F.array(*(feature.cast("double") for feature in columns))
