"""Small synthetic corpora."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Synthetic edge cases that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "two Words",
    "ends in space ",
    "it's I'LL we've  two  spaces\n\n\nthree \n lines",
    "no-break   space　\nwide   em\u0085 \x1c next",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE é ́accent",
    "日本語のテキスト 한국어 👩‍💻 Tiếng Việt ՘x \U00011de0",
    "a <|endoftext|> b<|endoftext|><|startoftext|> <|next word|> \x00",
    "1234567890 3.14 " + "x" * 3000 + " " + "ab" * 700 + " " * 500 + "!" * 300,
]


def prose(seed, num_words):
    """Generate sentences and lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "ren",
        "to",
        "mi",
        "sul",
        "é",
        "bo",
        "tra",
        "vin",
        "ü",
        "da",
        "pel",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def make_edge_case_rows():
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose("long", 70_000),
                *(prose(n, 5 + 9 * n) for n in range(30)),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], prose("shared", 40)),
        (None, prose("no id", 40)),
        (None, None),
    ]


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = """score token_ids decoded n_tokens simhash sketch digest row spans verdict component component_id slice
        place terms statistics replacements document point shard group vector key _salt a.b"""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names.split()))


def find_connected_components(num_nodes, edges):
    """Return the connected component, as a set of nodes, of each node from 0 to ``num_nodes - 1``."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
