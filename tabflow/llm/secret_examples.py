"""Synthetic training data for the secret tagger, built by injecting fake credentials and harmless decoys into passages.

Real secrets cannot be collected into a training set. All values here are randomly generated and grant no access.
"""

from __future__ import annotations

import random
import string
import uuid

ALPHANUMERIC = string.ascii_letters + string.digits
HEX = "0123456789abcdef"

# Key names that commonly hold credentials, key names that do not, and well-known token prefixes.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "access_token",
    "auth_token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "credential",
    "db_password",
)
NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "port",
    "path",
    "title",
    "version",
    "timeout",
    "count",
    "mode",
    "level",
    "email",
    "date",
    "color",
    "region",
    "format",
)
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "hf_",
    "npm_",
    "AIza",
)

# Assignment syntax used in code and config files, and other contexts in which credentials appear.
ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{} = '{}'",
    '{}="{}"',
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "--{}={}",
)
SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    "postgres://admin:{}@db.example.com/main",
)


def inject_secret_or_decoy(
    passage: str, chance: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Insert a secret or a decoy at a random word boundary. Return the new text and the secret's span, if any."""
    words = passage.split(" ")
    insert_at = chance.randint(0, len(words))
    is_secret = chance.random() < 0.5
    template, value = (_generate_secret if is_secret else _generate_decoy)(
        words, chance
    )
    prefix, suffix = template.split("{}")
    before = " ".join([*words[:insert_at], prefix])
    after = " ".join(
        [suffix + chance.choice(["", "", "", ".", ","]), *words[insert_at:]]
    )
    return before + value + after, [(len(before), len(before) + len(value))] * is_secret


def _generate_secret(words: list[str], chance: random.Random) -> tuple[str, str]:
    """Return a template with a {} placeholder and a secret to fill it. Short secrets are only detectable in context."""
    high_entropy_values = [
        _random_string(HEX, 32, 64, chance),
        _random_string(ALPHANUMERIC, 24, 48, chance),
        _random_string(ALPHANUMERIC + "+/", 38, 44, chance) + chance.choice(["", "="]),
        chance.choice(TOKEN_PREFIXES) + _random_string(ALPHANUMERIC, 20, 40, chance),
        chance.choice(["AKIA", "ASIA"])
        + _random_string(string.ascii_uppercase + string.digits, 16, 16, chance),
        ".".join(
            "eyJ" + _random_string(ALPHANUMERIC, 20, 60, chance) for _ in range(3)
        ),
    ]
    if chance.random() < 0.3:
        return "{}", chance.choice(high_entropy_values)
    short_values = [
        _random_string(ALPHANUMERIC, 8, 20, chance),
        _random_word_with_digits(chance),
        _random_string(ALPHANUMERIC, 3, 8, chance)
        + chance.choice("!@#$%&*-_")
        + _random_string(ALPHANUMERIC, 3, 8, chance),
    ]
    template = (
        chance.choice(SECRET_TEMPLATES)
        if chance.random() < 0.15
        else _random_assignment(SECRET_NAMES, chance)
    )
    return template, chance.choice(high_entropy_values + 2 * short_values)


def _generate_decoy(words: list[str], chance: random.Random) -> tuple[str, str]:
    if chance.random() < 0.2:
        # Hard negative: only the key name distinguishes this value from a weak password.
        return _random_assignment(NON_SECRET_NAMES, chance), _random_word_with_digits(
            chance
        )
    word = "".join(filter(str.isalpha, chance.choice(words))) or "main"
    number = _random_string(string.digits, 1, 5, chance)
    value = chance.choice(
        [
            word,
            word + number,
            number,
            _random_string(string.digits, 8, 19, chance),
            ".".join(
                _random_string(string.digits, 1, 3, chance)
                for _ in range(chance.randint(2, 4))
            ),
            f"+1 ({chance.randrange(1000):03d}) 555-{chance.randrange(10_000):04d}",
            f"{chance.randint(1990, 2030)}-{chance.randint(1, 12):02d}-{chance.randint(1, 28):02d}",
            f"{word}.{number}@mail{chance.randrange(10)}.example.com",
            f"https://www.example.org/{word}/{number}?page={chance.randrange(10)}",
            f"{word.lower()}{chance.choice(NON_SECRET_NAMES).title()}",
            f"{word}_{chance.choice(NON_SECRET_NAMES)}".upper(),
            str(uuid.UUID(int=chance.getrandbits(128), version=4)),
            chance.choice(SECRET_NAMES),
        ]
    )
    return (
        _random_assignment((*NON_SECRET_NAMES, word), chance)
        if chance.random() < 0.6
        else "{}"
    ), value


def _random_assignment(names: tuple[str, ...], chance: random.Random) -> str:
    cased_name = chance.choice([str.lower, str.lower, str.upper, str.title])(
        chance.choice(names)
    )
    return chance.choice(ASSIGNMENT_TEMPLATES).format(cased_name, "{}")


def _random_word_with_digits(chance: random.Random) -> str:
    return _random_string(string.ascii_lowercase, 4, 9, chance) + _random_string(
        string.digits, 1, 4, chance
    )


def _random_string(
    alphabet: str, min_length: int, max_length: int, chance: random.Random
) -> str:
    return "".join(chance.choices(alphabet, k=chance.randint(min_length, max_length)))
