"""Synthetic labelled findings to train the secret scanner until analysts have reviewed real ones.

Every value is randomly generated in a well-known format; none is or ever was a real credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.llm import secret_words as words
from tillwatch.sources.files import create_literal_df

_FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

# Pairs of (separator between a name and its value, suffix after the value).
_ASSIGNMENTS = [
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    ('="', '"'),
    (' = "', '"'),
    ('": "', '",'),
]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate findings with columns `path`, `before`, `value`, `after` and `is_secret`."""
    rng = random.Random(seed)
    rows = [_generate_finding(rng) for _ in range(count)]
    return create_literal_df(spark, rows, StructType.fromDDL(_FINDING_SCHEMA))


def _generate_finding(rng: random.Random) -> tuple:
    """Generate one labelled finding.

    Issued tokens are always secrets; other strong values are labelled by variable name or path.
    """
    path_kind, path = _path(rng)
    context_kind, before, suffix = _generate_context(rng)
    value_kind, value = _generate_value(rng)
    has_credential_context = context_kind == "credential"
    is_secret = {
        "issued": True,
        "random": has_credential_context
        or (context_kind, path_kind) == ("assigned", "settings"),
        "digest": has_credential_context,
        "chosen": has_credential_context and path_kind != "example",
        "harmless": False,
    }[value_kind]
    return (
        path,
        f"{_generate_prose(rng)} {before}",
        value,
        f"{suffix} {_generate_prose(rng)}",
        is_secret,
    )


def _path(rng: random.Random) -> tuple[str, str | None]:
    name = rng.choice(("app", "blog", "lib", "news", "src", "wiki"))
    return rng.choice(
        [
            ("settings", f"{name}/{rng.choice(words.SETTINGS_WORDS)}"),
            ("example", f"{rng.choice(words.EXAMPLE_WORDS)}/{name}.py"),
            ("other", f"{name}/{rng.randrange(100)}.html"),
            ("other", None),
        ]
    )


def _generate_context(rng: random.Random) -> tuple[str, str, str]:
    separator, suffix = rng.choice(_ASSIGNMENTS)
    scope = rng.choice(("", "", "db_", "service.", "my-"))
    apply_case = rng.choice((str.lower, str.lower, str.upper))
    neutral_words = [
        word for word in words.DICTIONARY if word not in words.CREDENTIAL_WORDS
    ]
    return rng.choices(
        [
            (
                "credential",
                apply_case(scope + rng.choice(words.CREDENTIAL_WORDS)) + separator,
                suffix,
            ),
            (
                "credential",
                rng.choice(("Authorization: Bearer ", "the password is ")),
                "",
            ),
            (
                "credential",
                f"postgres://{rng.choice(neutral_words)}:",
                "@db.example.com/main",
            ),
            (
                "public",
                apply_case(scope + rng.choice(words.IDENTIFIER_WORDS)) + separator,
                suffix,
            ),
            ("public", rng.choice(words.IDENTIFIER_WORDS) + " ", ""),
            (
                "assigned",
                apply_case(scope + rng.choice(neutral_words)) + separator,
                suffix,
            ),
            ("prose", "", ""),
        ],
        weights=(8, 1, 1, 2, 1, 3, 5),
    )[0]


def _generate_value(rng: random.Random) -> tuple[str, str]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    prefix = rng.choice(words.ISSUER_PREFIXES)
    if prefix == "-----BEGIN":
        token = f"{prefix} PRIVATE KEY-----\n{random_string(_BASE62, 64, 400)}\n-----END PRIVATE KEY-----"
    elif prefix.isupper():
        digits = rng.choice(("", "234567", string.digits))
        token = prefix + random_string(string.ascii_uppercase + digits, 16, 16)
    else:
        token = prefix + random_string(_BASE62, 20, 80)
    sampled_words = rng.sample(words.DICTIONARY, rng.randint(2, 4))
    number = random_string(string.digits, 1, 4)
    values_by_kind = {
        "issued": [token],
        "random": [
            random_string(_BASE62, 16, 48),
            random_string(_BASE62 + "+/", 24, 88),
        ],
        "digest": [
            random_string(_HEX, 12, 32),
            random_string(_HEX, 32, 64),
            random_string(_HEX.upper(), 16, 40),
            str(uuid.UUID(int=rng.getrandbits(128))),
        ],
        "chosen": [
            _generate_word(rng).title() + number + "!",
            random_string(_BASE62 + "!#%*", 8, 15),
            rng.choice(" ,;&<>()=:").join(
                random_string(_BASE62 + "!#%*", 3, 8) for _ in sampled_words
            ),
            " ".join(_generate_word(rng) for _ in range(rng.randint(3, 12))),
            " ".join(
                random_string(string.ascii_lowercase, 3, 9)
                for _ in range(rng.randint(3, 6))
            ),
        ],
        "harmless": [
            sampled_words[0]
            + "".join(sampled_words[1:]).title()
            + rng.choice(("", number)),
            rng.choice("_-./ ").join(sampled_words) + rng.choice(("", number)),
            "${" + "_".join(sampled_words).upper() + "}",
            rng.choice(("", prefix)) + rng.choice("x*0X") * rng.randint(8, 32),
            token[:13] + rng.choice(words.EXAMPLE_WORDS).upper(),
            random_string(string.digits, 6, 20),
            rng.choice((str.lower, str.title))(
                _generate_word(rng) + _generate_word(rng)
            ),
            _generate_word(rng) + _generate_word(rng).title() + _generate_word(rng),
            max(sampled_words, key=len),
        ],
    }
    value_kind = rng.choices(list(values_by_kind), weights=(3, 2, 4, 2, 7))[0]
    return value_kind, rng.choice(values_by_kind[value_kind])


def _generate_word(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(rng.choice("bdghklmnrst") + rng.choice("aeiou") for _ in syllables)


def _generate_prose(rng: random.Random) -> str:
    return " ".join(_generate_word(rng) for _ in range(rng.randrange(5)))
