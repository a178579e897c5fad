"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from cohortspark.session import create_small_dataframe

CONFLICTING_COLUMNS = [
    "_id",
    "_variant",
    "_cut",
    "_firsts",
    "_source",
    "_group",
    "_carried_0",
    "size",
    "TEXT",
    "a.b",
    "start",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi né su ta ri o pe du"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of ids and texts, plus columns that collide with operators' internal names."""
    df = create_small_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('k', 1) AS tags",
    )


def make_duplicate_documents() -> list[tuple]:
    """Build rows with exact, near and substring duplicates, within and across documents, plus edge cases."""
    rng = random.Random(1)
    base = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 13)
    texts = [
        base,
        base,
        base.replace(" ", " \t", 40),
        "echo " * 400,
        "ab" * 300,
        "one two three " * 50 + passage,
    ]
    texts += [
        " ".join(word if rng.random() > 0.02 else "x" for word in base.split(" "))
        for _ in range(8)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 40))} {passage} {generate_text(rng, rng.randint(0, 40))}"
        for _ in range(12)
    ]
    texts += [
        f"{generate_text(rng, 12, 'a b')}\n{line}\n{generate_text(rng, 12, 'a b')}"
        for _ in range(25)
    ]
    texts += [
        " ".join(rng.choices("ab", k=600)),
        "\0" * 150 + "\1" + "\0" * 130,
        None,
        "",
        " \n ",
        "short",
    ]
    texts += [f"{generate_text(rng, 40_000)} {passage} {base[:400]}"]
    rows = list(zip(rng.sample(range(-5, 500), len(texts)), texts, strict=True))
    duplicate_text = generate_text(rng, 80)
    return [
        *rows,
        (600, duplicate_text),
        (600, duplicate_text),
        (None, f"{duplicate_text} {generate_text(rng, 30)}"),
    ]


def flag_duplicate_windows(sequences: dict, window: int) -> dict:
    """Return a boolean mask per id marking the tokens in any previously seen window. The null id sorts last."""
    seen, masks = set(), {}
    for doc_id in sorted(sequences, key=lambda doc_id: (doc_id is None, doc_id)):
        tokens = sequences[doc_id]
        masks[doc_id] = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if tokens[start : start + window] in seen:
                masks[doc_id][start : start + window] = [True] * window
            seen.add(tokens[start : start + window])
    return masks


def find_spans(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the start and length of each maximal run of ``True`` values."""
    return [(run.start(), len(run[0])) for run in re.finditer(b"\1+", bytes(flags))]
