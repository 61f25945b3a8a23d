"""Generate small versions of all input tables, filled with edge cases their schemas allow.

All data is synthetic, including names, IDs, papers, questions and model replies.
Values are sampled repeatedly from small pools to force every kind of key collision.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from random import Random

from claimgraph.catalog import SOURCE_NAMES, SOURCES, Source
from claimgraph.model import NODE_TYPES, PREDICATES

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
LONG_NAME = "-".join(f"{i},{i + 1}'-(ethyl)" for i in range(60))

EDGE_CASE_NAMES = [
    *(
        "Lead",
        "lead",
        " Lead\u00a0",
        "LEAD\x1c",
        "misleading",
        "İodine",
        "ΟΔΟΣ",
        "οδος",
    ),
    *(
        "a,b",
        'grade "B"',
        '"',
        "#17 dye",
        "two\nlines",
        "note\n# not a comment",
        "back\\slash\\",
    ),
    *(
        "cr\rinside",
        "100%",
        "a_c",
        "abc",
        "(x)[y]",
        "{0}",
        " ",
        "\u3000",
        "",
        "NA",
        " NA",
        "none",
    ),
    *("\u200bhidden", "🧪 mix", "\uffffend", "a|b", LONG_NAME, LONG_NAME[:-1] + "]"),
    *("Alopecia", "alopecia areata", "Diabetes", "PREDIABETIC state"),
]
CHEMICAL_IDS = [f"C{i}" for i in range(24)]
DISEASE_IDS = [f"D{i}" for i in range(14)]
PHENOTYPE_IDS = [f"P{i}" for i in range(6)]
EDGE_CASE_IDS = [
    None,
    "",
    "NA",
    " ",
    " C1",
    "c1",
    "C1",
    "D1",
    "P1",
    "Lead",
    "🧪",
    "\uffff",
    'i,"d',
]
PAPER_IDS = [
    "1000001",
    "1000002",
    "1000003",
    "01000001",
    "10000011",
    "7",
    "🧪",
    "\uffff",
]
LABELS = [
    *(
        None,
        "",
        " ",
        "null",
        "marker/mechanism",
        " Therapeutic\t",
        "therapeutic|x",
        "Because",
    ),
    *(
        "associated cause",
        "positive Association",
        "linked to",
        "increases^phenotype",
        "inhibits",
    ),
    *(" Decreases ^x|increases^y", "affects^x|inhibits^y", "a|increases^x"),
    *("causes^x", "^x", "NA^x"),
]
NUMERIC_STRINGS = [
    None,
    "NA",
    "3",
    " 3.20 ",
    "3,20",
    ">3",
    "3.",
    "1e3",
    "007",
    "1999",
    "1234567890",
    "٣",
]
SOURCE_CHOICES = [*SOURCE_NAMES * 3, "miner", "", "a/b=c", "other"]


def _random_timestamp(rng: Random, minutes: int = 240) -> datetime:
    offset = timedelta(minutes=rng.randrange(minutes))
    return START_TIME + offset + timedelta(microseconds=rng.choice([0, 0, 1]))


def _random_paper_ids(rng: Random) -> list[str | None]:
    return rng.choices(
        [*PAPER_IDS, None, "", " 1000001\u2003", "1|2"], k=rng.randrange(4)
    )


def _random_name_pool(rng: Random) -> list[str]:
    return rng.choice([EDGE_CASE_NAMES[:6], EDGE_CASE_NAMES])


def _id(rng: Random, valid_ids: list[str]) -> str | None:
    return rng.choice(EDGE_CASE_IDS if rng.random() < 0.25 else valid_ids)


def _random_cell(rng: Random, source: Source, column: str) -> str | None:
    if column == source.label_column:
        return rng.choice(LABELS)
    if column in (source.roles["evidence"], "studycountries"):
        return rng.choice(
            [None, "NaN", *["|".join(p or "" for p in _random_paper_ids(rng))] * 6]
        )
    if column.endswith("name"):
        return None if rng.random() < 0.15 else rng.choice(_random_name_pool(rng))
    if column.endswith("id"):
        return _id(rng, DISEASE_IDS if column == "diseaseid" else CHEMICAL_IDS)
    return rng.choice(NUMERIC_STRINGS)


def _random_cells(rng: Random, source: Source) -> list[str | None]:
    return [_random_cell(rng, source, column) for column in source.columns]


def csv_record(cells: list[str | None], quote_all: bool = False) -> str:
    def escape_cell(cell: str) -> str:
        needs_quotes = (
            quote_all or cell.startswith("#") or any(char in cell for char in ',"\r\n')
        )
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    return ",".join(escape_cell(cell or "") for cell in cells)


def _random_dump_records(rng: Random) -> list[tuple]:
    named_sources = [(source.name, source) for source in SOURCES] + [
        ("_other/x", SOURCES[0])
    ]
    deliveries = [
        (*pair, file_no, _random_timestamp(rng, 3))
        for pair in named_sources
        for file_no in (-1, 2, 10)
    ]
    records = []
    for record_no in rng.sample(range(5000), 700):
        name, source, file_no, delivered_at = rng.choice(deliveries)
        cells = _random_cells(rng, source)
        ragged_rows = [cells[:-1], cells[:5], [*cells, None], [*cells, "x,y"]]
        record = csv_record(rng.choice([cells] * 6 + ragged_rows), rng.random() < 0.1)
        skipped_lines = ["", "   ", "#", '# an "odd quote', '# a,"b']
        text = rng.choice([record] * 30 + [*skipped_lines, "\t", '""'])
        records.append((record_no, name, file_no, delivered_at, text))
    return records


def _random_feed_records(rng: Random) -> list[tuple]:
    def sample_value(common_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.05 else common_values)

    def random_endpoint(valid_ids: list[str]) -> tuple:
        name = sample_value(_random_name_pool(rng), [None])
        return (
            name,
            _id(rng, valid_ids),
            sample_value(NODE_TYPES, [None, "chemical", "Gene"]),
        )

    records = [
        (
            record_id,
            _random_timestamp(rng),
            rng.choice(
                [
                    None,
                    _random_timestamp(rng),
                    _random_timestamp(rng) - timedelta(days=30000),
                ]
            ),
            *random_endpoint([*CHEMICAL_IDS[:4], "new", "gone"]),
            sample_value(PREDICATES[:3], [None, "CAUSES "]),
            *random_endpoint(DISEASE_IDS[:4]),
            sample_value(SOURCE_CHOICES, [None]),
            sample_value([_random_paper_ids(rng)], [None]),
            rng.choice(LABELS),
        )
        for record_id in rng.sample(range(-50, 5000), 400)
    ]
    records += rng.choices(records[:20], k=60)
    return rng.sample(records, len(records))


def _graph(rng: Random) -> tuple[list[tuple], list[tuple]]:
    ids_by_type = zip(NODE_TYPES, (CHEMICAL_IDS, DISEASE_IDS, PHENOTYPE_IDS))
    nodes = {
        key: (rng.choice(EDGE_CASE_NAMES), node_type)
        for node_type, keys in ids_by_type
        for key in keys
    }
    nodes |= {
        name: (name, rng.choice([*NODE_TYPES, "Gene"])) for name in EDGE_CASE_NAMES
    }
    endpoint_ids = [*nodes, "gone", "lost"]
    edges = {
        (
            rng.choice(
                rng.choice([CHEMICAL_IDS] * 3 + [CHEMICAL_IDS[:2], endpoint_ids])
            ),
            rng.choice(
                rng.choice(
                    [DISEASE_IDS] * 2 + [PHENOTYPE_IDS, PHENOTYPE_IDS[:2], endpoint_ids]
                )
            ),
            rng.choice(
                [*PREDICATES, *["INCREASES", "DECREASES", "TREATS"] * 2, "treats"]
            ),
            rng.choice(SOURCE_CHOICES),
        ): _random_paper_ids(rng)
        for _ in range(520)
    }
    nodes |= {
        f"island{i}": ("diabetic islet" if i == 3 else "islet", "Disease")
        for i in range(4)
    }
    edges |= {
        (f"island{i}", f"island{i + 1}", "LINKED_TO", "miner"): [] for i in range(2)
    }
    node_rows = [(key, *node) for key, node in nodes.items()]
    return node_rows, [(*key, paper_ids) for key, paper_ids in edges.items()]


def _random_term(rng: Random) -> str:
    name = rng.choice(EDGE_CASE_NAMES)
    start = rng.randrange(len(name) + 1)
    misspelt = name[:start] + "x" + name[start + rng.randrange(3) :]
    return rng.choice(
        [name, name[start:], name[start : start + 2], misspelt, "e", "lead"]
    )


def _random_questions(rng: Random) -> list[tuple]:
    return [
        (
            question_id,
            _random_timestamp(rng, 30),
            rng.choice(
                ["", "%s {0} <R> $1\\", f"What does {rng.choice(EDGE_CASE_NAMES)} do?"]
            ),
            rng.choice([None, *[_random_term(rng)] * 8]),
            rng.choice([*["head", "tail"] * 5, None, "HEAD"]),
            rng.choice([*[None] * 10, *PREDICATES, "treats", "nonsense"]),
            rng.choice([*[None] * 25, *SOURCE_CHOICES]),
            rng.choice([None, None, -1, 0, 1, 20, 21, 2**31 - 1]),
        )
        for question_id in range(-5, 200)
    ]


def _random_query_reply(rng: Random) -> str | None:
    term = rng.choice([str.lower, str.lower, str])(_random_term(rng))
    clauses = [
        rng.choice(["MATCH", "match"]),
        f"(h)-[r:RELATES_TO]->(t) WHERE toLower({rng.choice('ht')}.name) Contains '{term}'",
        *rng.choice([[], [], [f"AND r.predicate = '{rng.choice(PREDICATES)}'"]]),
        *rng.choice([[], [], [], [f"and r.source = '{rng.choice(SOURCE_CHOICES)}'"]]),
        rng.choice(
            ["RETURN h.name"] * 4 + ["return t.name as x_1,\tr.pubmed_ids", "RETURN h"]
        ),
        *rng.choice(
            [[], [], ["LIMIT 0"], ["limit 003"], ["LIMIT 25"], ["LIMIT 1234567890"]]
        ),
    ]
    query = rng.choice([" ", "\r\n", " \x0b"]).join(clauses)
    query += rng.choice(["", "", "", ";", " ;"])
    templates = [
        "%s",
        "\u00a0%s\n",
        "```cypher\n%s\n```",
        "Sure: ```%s",
        "```%s``` or ```x```",
    ] * 3
    templates += ["```Cypher %s```", "cypher %s", "````%s```", "``````%s"]
    reply = rng.choice(templates) % query
    return rng.choice([None, "", "MATCH (n) DETACH DELETE n", *[reply] * 15])


def _random_replies(rng: Random) -> list[tuple]:
    replies = []
    for reply_id in rng.sample(range(5000), 700):
        kind = rng.choice(["query", "query", "answer", "answer", "Query"])
        citations = "PMID:".join(rng.choices([*PAPER_IDS, "9999999"], k=4))
        answer = rng.choice([None, "", *[citations] * 5])
        text = answer if kind == "answer" else _random_query_reply(rng)
        replies.append(
            (reply_id, rng.randrange(210), _random_timestamp(rng, 40), kind, text)
        )
    return replies


def _random_graph_queries(rng: Random) -> list[tuple]:
    lookup = "MATCH (h)-[r:RELATES_TO]->(t) WHERE toLower(h.name) CONTAINS $term RETURN t.name"
    return [
        (
            query_id,
            rng.choice([None, "", "MATCH (n) RETURN n", *[f" {lookup}\n"] * 6]),
            rng.choice(
                [
                    None,
                    [],
                    [("term", None)],
                    *[[("term", _random_term(rng).lower())]] * 6,
                ]
            ),
        )
        for query_id in range(40)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(seed)
    tables = {
        source.table: [
            (n, *_random_cells(rng, source))
            for n in rng.sample(range(-20, 3000), n_rows)
        ]
        for source, n_rows in zip(SOURCES, (500, 90, 300))
    }
    tables["stored_nodes"], tables["stored_edges"] = _graph(rng)
    return tables | {
        "dump_records": _random_dump_records(rng),
        "triplet_feed": _random_feed_records(rng),
        "questions": _random_questions(rng),
        "model_replies": _random_replies(rng),
        "graph_queries": _random_graph_queries(rng),
    }
