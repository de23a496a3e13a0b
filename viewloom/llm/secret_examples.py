"""Generate synthetic training data for a secret tagger, since real credentials cannot be labelled in bulk.

Random values in common secret formats are inserted into corpus passages and small config files,
along with similar-looking non-secrets as hard negatives. None of the values are real credentials.
"""

from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from viewloom.llm.secret_patterns import PATTERNS, find_pattern_spans

Example = tuple[str, list[tuple[int, int]]]

_ALPHANUMERIC = ascii_letters + digits
_HEX = digits + "abcdef"
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"

# API key prefixes used by public services, followed by field names and line templates for the values.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "rk_test_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "db password",
    "secret",
    "client secret",
    "secret key",
    "token",
    "access token",
    "auth token",
    "api key",
    "access key",
    "private key",
    "credentials",
    "auth",
)
_NON_SECRET_NAMES = (
    "id",
    "request id",
    "user",
    "user name",
    "name",
    "host",
    "url",
    "path",
    "version",
    "created at",
    "email",
    "class name",
    "title",
    "account",
    "build",
    "address",
    "type",
    "output file",
    "token count",
    "key file",
)
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{}"',
    "{name} = '{}'",
    "{name} = {}",
    "{name}={}",
    "{name}: {}",
    '"{name}": "{}",',
    "export {name}={}",
    "--{name} {}",
    "the {name} is {}.",
    "<{name}>{}</{name}>",
    'connect({name}="{}")',
    "https://example.org/v1/items?{name}={}&page=2",
)
_EXPRESSION_TEMPLATES = (
    "{name}>={}",
    "if {name} == {}:",
    "{name}({}, 2)",
    "{name}[{}]",
    "{name}:{}",
    "{name}.{}()",
)
_CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "{name}://app:{}@db.example.org/x",
)
_PLACEHOLDERS = (
    "${TOKEN}",
    "$PASSWORD",
    "<hidden>",
    "********",
    "None",
    "null",
    "true",
    "empty",
    "wrong",
)


def generate_synthetic_examples(
    passages: Sequence[str], n_examples: int, seed: int
) -> Iterator[Example]:
    """Yield texts with the ``(start, end)`` spans of inserted secrets and of any other pattern matches."""
    rng = Random(seed)
    for passage in islice(cycle(passages or [""]), n_examples):
        words = [word for word in passage.split() if word.isascii() and word.isalpha()]
        generator = _ExampleGenerator(rng, words or ["value"])
        if rng.random() < 0.3:
            parts = [
                part
                for _ in range(rng.randint(1, 6))
                for part in (*generator.line(), ("\n", False))
            ]
        else:
            offset = passage.find(" ", rng.randint(0, len(passage))) + 1
            before = passage[:offset] + rng.choice(["", "\n"])
            after = rng.choice(" \n") + passage[offset:]
            parts = [(before, False), *generator.line(), (after, False)]
        text, spans = "", []
        for part, is_secret in parts:
            spans += [(len(text), len(text) + len(part))] * is_secret
            text += part
        pattern_spans = [
            span[1:] for kind in PATTERNS for span in find_pattern_spans(text, kind)
        ]
        non_overlapping = [
            (a, b)
            for a, b in pattern_spans
            if all(end <= a or b <= start for start, end in spans)
        ]
        yield text, spans + non_overlapping


class _ExampleGenerator:
    def __init__(self, rng: Random, words: Sequence[str]):
        self._chance, self._words = rng, words

    def line(self) -> list[tuple[str, bool]]:
        """Generate a random line as a list of ``(text, is_secret)`` parts."""
        choice = self._chance.choice
        if self._chance.random() < 0.01:
            return self._private_key()
        templates, names, generate_value, is_secret = choice(
            [
                (_ASSIGNMENT_TEMPLATES, _SECRET_NAMES, self._key, True),
                (_ASSIGNMENT_TEMPLATES, _SECRET_NAMES, self._password, True),
                (
                    _CREDENTIAL_TEMPLATES,
                    ["postgres", "https", "redis"],
                    choice([self._key, self._password]),
                    True,
                ),
                (["{}", "{}.", "{},", '"{}"', "({})"], [""], self._key, True),
                (_ASSIGNMENT_TEMPLATES, self._words, self._key, True),
                (_ASSIGNMENT_TEMPLATES, _NON_SECRET_NAMES, self._harmless, False),
                (_ASSIGNMENT_TEMPLATES, self._words, self._harmless, False),
                (_EXPRESSION_TEMPLATES, self._words, self._harmless, False),
                (
                    _ASSIGNMENT_TEMPLATES,
                    _SECRET_NAMES,
                    lambda: choice(_PLACEHOLDERS),
                    False,
                ),
                (
                    ["{name} {}", "{name}, {}", "{name}. {}"],
                    _SECRET_NAMES,
                    lambda: choice(self._words),
                    False,
                ),
                (["{}", "{}.", "{},", '"{}"', "({})"], [""], self._harmless, False),
            ]
        )
        before, after = (
            choice(templates)
            .replace("{name}", self._spelt(choice(names).split()))
            .split("{}")
        )
        return [(before, False), (generate_value(), is_secret), (after, False)]

    def _key(self) -> str:
        choice, rand_str = self._chance.choice, self._draw
        return choice(
            [
                choice(_KEY_PREFIXES) + rand_str(_ALPHANUMERIC, 20, 48),
                f"{rand_str(ascii_lowercase, 2, 5)}{choice('_-')}{rand_str(choice([_URL_SAFE, _HEX]), 32, 48)}",
                f"eyJ{rand_str(_URL_SAFE, 17, 33)}.eyJ{rand_str(_URL_SAFE, 20, 80)}.{rand_str(_URL_SAFE, 43, 43)}",
                rand_str(_BASE64, 22, 86) + choice(["", "=", "=="]),
                rand_str(
                    choice([_ALPHANUMERIC, _ALPHANUMERIC, ascii_uppercase + digits]),
                    20,
                    64,
                ),
                rand_str(choice([_HEX, _HEX.upper()]), 32, 64),
            ]
        )

    def _password(self) -> str:
        choice, rand_str = self._chance.choice, self._draw
        word_password = (
            self._spelt([rand_str(ascii_lowercase, 4, 9)])
            + rand_str(digits, 1, 4)
            + choice(["", "!", "#", "$"])
        )
        return choice([word_password, rand_str(_ALPHANUMERIC + "!#$%*", 8, 20)])

    def _private_key(self) -> list[tuple[str, bool]]:
        lines = [self._draw(_BASE64, 64, 64) for _ in range(3)] + [
            self._draw(_BASE64, 20, 60) + "="
        ]
        body = [part for line in lines for part in (("\n", False), (line, True))]
        return [
            ("-----BEGIN PRIVATE KEY-----", False),
            *body,
            ("\n-----END PRIVATE KEY-----", False),
        ]

    def _harmless(self) -> str:
        rand_str = self._draw
        words = self._chance.choices(self._words, k=self._chance.randint(1, 5))
        return self._chance.choice(
            [
                "-".join(rand_str(_HEX, length, length) for length in (8, 4, 4, 4, 12)),
                ".".join(
                    rand_str(digits, 1, 3) for _ in range(self._chance.randint(2, 4))
                ),
                "20{}-{}-{}T{}:{}:{}Z".format(
                    *(rand_str(digits, 2, 2) for _ in range(6))
                ),
                f"{words[0]}.{rand_str(digits, 1, 2)}@mail{rand_str(digits, 0, 1)}.example.com",
                f"https://www.example.org/{'/'.join(words)}/{rand_str(digits, 0, 6)}",
                f"/{'/'.join(words)}_v{rand_str(digits, 1, 2)}.{rand_str(ascii_lowercase, 2, 4)}",
                self._spelt(words) + rand_str(digits, 0, 2),
                rand_str(ascii_lowercase, 2, 8) + rand_str(digits, 1, 3),
                self._spelt(words),
                rand_str(digits, 1, 19),
                rand_str(digits, 1, 4) + rand_str(ascii_letters, 0, 2),
                rand_str(_HEX, 6, 12),
            ]
        )

    def _spelt(self, words: Sequence[str]) -> str:
        """Join words into an identifier using a randomly chosen naming convention."""
        snake_case = "_".join(words)
        pascal_case = "".join(word.title() for word in words)
        camel_case = pascal_case[:1].lower() + pascal_case[1:]
        return self._chance.choice(
            [snake_case, snake_case.upper(), "-".join(words), pascal_case, camel_case]
        )

    def _draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._chance.choices(
                alphabet, k=self._chance.randint(min_length, max_length)
            )
        )
