"""Input tables for tests. All ids, texts and files are synthetic, and malformed values are intentional."""

import csv
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from viewloom.functions.calendar import DAYS_PER_MONTH, DAYS_PER_YEAR, MONTHS
from viewloom.sources.schemas import SCHEMAS

FIRST_DAY, LAST_DAY = 2456200, 2456496
INT32_MAX = 2**31 - 1


def date(day_number: int) -> dict:
    year, day_of_year = divmod(day_number, DAYS_PER_YEAR)
    month, day = divmod(day_of_year, DAYS_PER_MONTH)
    return {"year": year, "month": MONTHS[month], "day_of_month": day + 1}


def view(
    view_id, user_id, item_id, seconds=600, day=FIRST_DAY, publisher="p", **others
) -> dict:
    ids = {
        "view_id": view_id,
        "adventurer_id": user_id,
        "content_id": item_id,
        "publisher_id": publisher,
    }
    return ids | {"seconds_viewed": seconds} | date(day) | others


def item(content_id, minutes=10, **others) -> dict:
    return {"content_id": content_id, "minutes": minutes} | date(FIRST_DAY) | others


def event(user_id, publisher="p", day=FIRST_DAY) -> dict:
    return {"adventurer_id": user_id, "publisher_id": publisher} | date(day)


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def write_tables(
    directory: Path, without: tuple[str, ...] = (), **rows: list[dict]
) -> str:
    """Write every input table as Parquet, empty unless rows are given, omitting the columns in `without`."""
    directory.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        table = to_arrow_table(table_name, rows.get(table_name, []))
        selected_columns = [
            column for column in table.column_names if column not in without
        ]
        pq.write_table(
            table.select(selected_columns), directory / f"{table_name}.parquet"
        )
    return str(directory)


def read_csv(directory: Path) -> list[dict]:
    """Read the rows of all CSV files that Spark wrote under a directory."""
    rows = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def generate_edge_case_tables(
    seed: int = 7, n_users: int = 60, n_items: int = 40, n_views: int = 1200
) -> dict:
    """Generate tables with nulls, duplicates, ties, unknown ids, extreme values and skewed user and item keys."""
    generator = _TableGenerator(seed, n_users, n_items)
    return {
        "content_views": generator.with_repeats(
            [generator.view(3 * i) for i in range(n_views)]
        ),
        "content_metadata": [
            generator.item(content_id) for content_id in generator.items[:-2]
        ],
        "adventurer_metadata": [
            generator.user(user_id) for user_id in generator.users[:-2]
        ],
        "subscriptions": generator.with_repeats(
            [generator.event() for _ in range(6 * n_users)]
        ),
        "cancellations": generator.with_repeats(
            [generator.event() for _ in range(4 * n_users)]
        ),
        "rec_lists": generator.with_repeats(
            [generator.shown_list() for _ in range(4 * n_users)]
        ),
        "ranking_lines": [
            {"line_id": i, "line_text": generator.line()} for i in range(2 * n_users)
        ],
        "submission_files": [
            {"file_name": f"f{i}.csv", "body": generator.body()} for i in range(30)
        ],
        "stop_words": [{"word": "the"}, {"word": "of"}],
    }


class _TableGenerator:
    WORDS = (
        "The",
        "of",
        "amber",
        "RIVER",
        "Été",
        "туман",
        "x",
        "r2_d2",
        "霧の港",
        "king's",
        "a\tb",
    )

    def __init__(self, seed: int, n_users: int, n_items: int):
        self.random = random.Random(seed)
        self.users = [f"{i:04d}" for i in range(n_users)]
        self.items = [f"{i:03d}" if i % 2 else f"i{i}" for i in range(n_items)]

    def one_of(self, *values):
        return self.random.choice(values)

    def skewed(self, ids: list[str]) -> str:
        return ids[0] if self.random.random() < 1 / 3 else self.random.choice(ids)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def date(self) -> dict:
        boundary_day = self.one_of(2456424, 2456448, 2456472) + self.one_of(-1, 0, 1)
        day = self.one_of(
            boundary_day, *self.random.sample(range(FIRST_DAY, LAST_DAY + 1), 3)
        )
        invalid_overrides = [
            {"month": None},
            {"month": ""},
            {"month": "lunaris "},
            {"day_of_month": None},
        ]
        return date(day) | self.one_of(*invalid_overrides, *[{}] * 30)

    def view(self, view_id: int) -> dict:
        typical_seconds = [
            0,
            3,
            29,
            30,
            60,
            120,
            180,
            300,
            420,
            600,
            self.random.randrange(4000),
        ]
        return self.event() | {
            "view_id": view_id,
            "content_id": self.skewed(self.items[1:]),
            "playlist_id": self.one_of(None, "l1", "l2"),
            "seconds_viewed": self.one_of(
                None, -5, -INT32_MAX - 1, INT32_MAX, *typical_seconds * 5
            ),
            "rating": self.one_of(None, None, None, None, 1.0, 3.0, 4.0, 5.0),
        }

    def event(self) -> dict:
        publisher = self.skewed(["p1", "p2", "007"])
        return {
            "adventurer_id": self.skewed(self.users),
            "publisher_id": publisher,
        } | self.date()

    def text(self) -> str | None:
        return self.one_of(
            None, "", *[", ".join(self.random.choices(self.WORDS, k=6))] * 6
        )

    def item(self, content_id: str) -> dict:
        return self.date() | {
            "content_id": content_id,
            "title": self.text(),
            "description": self.text(),
            "genre_id": self.one_of(None, "ACT", "ACT", "COM", "DOC", "act"),
            "language_code": self.one_of(
                None, "AA", "AA", "AA", "BB", "BB", content_id.upper()
            ),
            "minutes": self.one_of(None, 0, -3, *[1, 1, 5, 10, 10, 10, 20, 45, 90] * 2),
        }

    def user(self, user_id: str) -> dict:
        return {
            "adventurer_id": user_id,
            "age": self.one_of(None, 10, 25, 25, 40, 1000, 1001, 9900),
            "gender": self.one_of(None, "F", "M", "NB", "m"),
            "region": self.one_of(
                None, "King's Fen", "Ösvick, Upper", "MARSH", "Marsh", " Marsh"
            ),
            "primary_language": self.one_of(
                None, "AA", "AA", "BB", self.one_of(*self.items).upper()
            ),
        }

    def shown_list(self) -> dict:
        method = self.one_of("stalled", *["first", "second try", "a/b=1"] * 5)
        choices = [None] if method == "stalled" else [None, "unknown", *self.items[:12]]
        return {
            "method_name": method,
            "adventurer_id": self.skewed([*self.users, "stranger"]),
            "rec1": self.one_of(*choices),
            "rec2": self.one_of(*choices),
        }

    def line(self) -> str | None:
        fields = self.random.choices(
            [*self.items, "", " i2"], k=self.one_of(0, 1, 3, 10, 60)
        )
        line = ",".join([self.skewed(self.users), *fields])
        return self.one_of(None, "", ",i2", "adventurer_id,rec1,rec2", *[line] * 12)

    def body(self) -> str | None:
        rows = [
            [user_id, *self.random.choices(self.items[:-2], k=3)]
            for user_id in self.users[:30]
        ]
        malformed_rows = [
            [],
            ["0001"],
            ["", "i2", "", "i2"],
            ["who", "I2", " i2", "i4", "extra"],
            [" "],
        ]
        rows += self.random.sample(malformed_rows, self.one_of(0, 0, 1, 3))
        header = self.one_of("user,a,b,c", *["adventurer_id,rec1,rec2,rec3"] * 5)
        body = self.one_of("\n", "\r\n").join([header, *map(",".join, rows), ""])
        return self.one_of(None, "", header, *[body] * 10)
