"""Small test corpora. All texts, languages and insults in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Function words and syllables for each synthetic language.
LANGUAGES = {
    "aa": ("ka no ti su me ra".split(), "ka ki ku ta to na ni mo ru se ha yo".split()),
    "bb": (
        "der und zu im ob es".split(),
        "sch ber ung tz ei ach pf ü en lich st ver".split(),
    ),
    "cc": ("да не по на из то".split(), "ба ви го ду же зи ло му не пе ры ся".split()),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id score kept size key row words digest component bucket slot shard origin copies ids head payload count "
    "carried listed_id n_words lang_pred ambiguous fingerprint _salt _whole_text"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "12 345 !!",
    "a b c",
    "\x00 \U0001f600 İ ß",
]


def generate_text(seed: Hashable, num_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    function_words, syllables = LANGUAGES[lang]

    def sample_word() -> str:
        return (
            rng.choice(function_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )

    return " ".join(
        (
            f"{sample_word()}."
            if n % 12 == 11
            else sample_word() if n % 12 else sample_word().title()
        )
        for n in range(num_words)
    )


def mutate_text(text: str, seed: Hashable, num_changes: int) -> str:
    """Replace ``num_changes`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_changes):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def junk(seed: int, lang: str = "aa") -> str:
    """Generate low-quality text: all caps, symbol spam, a navigation menu or keyword stuffing, depending on the seed."""
    words = generate_text(seed, 160, lang).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word + "#*$%&"[len(word) % 5] * 3 for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:4] for _ in range(40)),
    ][seed % 4]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows with optional lang and source, and add the conflicting columns."""
    return with_conflicting_columns(
        frame(
            spark,
            [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows],
            DOCUMENT_SCHEMA,
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal columns, to expose name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using plain union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
