"""Tests for reading dump files. All data, including the malformed records, is synthetic."""

import gzip
from random import Random

import pytest

from claimgraph import files
from claimgraph.catalog import CHEM_DISEASE, EXPOSURE, PHENO
from claimgraph.functions.cells import count_fields, split_fields
from claimgraph.sources.csv_records import split_records
from claimgraph.sources.dump_files import DumpScan, read_folder_records
from claimgraph.sources.dumps import open_dumps, rejected_records, dumps_from_scan
from tests.support.metrics import measured_work
from tests.support.odd_tables import csv_record
from tests.support.tables import bag, create_df

SPECIAL_CHARS = [
    '"',
    ",",
    "\n",
    "\n",
    "\n#",
    "\\",
    "#",
    " ",
    "a",
    "\r",
    "é",
    "\x00",
    "🧪",
]


def random_cells(rng):
    n_fields = rng.randint(1, 5)
    return [
        "".join(rng.choices(SPECIAL_CHARS, k=rng.randrange(7))) for _ in range(n_fields)
    ]


def test_fields_round_trip_through_csv_record(spark):
    rng = Random(1)
    rows = [random_cells(rng) for _ in range(3000)]
    expected = {
        csv_record(fields, rng.random() < 0.2): (fields, len(fields)) for fields in rows
    }
    records = create_df(spark, "record string", [(record,) for record in expected])
    actual = records.select(
        "record", split_fields(records.record), count_fields(records.record)
    )
    assert {record: (fields, n) for record, fields, n in actual.collect()} == expected


@pytest.mark.parametrize("split_bytes", [10**6, 900, 300])
def test_records_are_independent_of_split_size(spark, configure, tmp_path, split_bytes):
    rng, expected = Random(split_bytes), []
    skipped = ["", '# an "odd quote', '#,"']
    edge_cases = [*skipped, 'a 5" nail,b', '"' + "\n" * 40 + '"']
    for name in ("a.csv", "b.csv"):
        regular_records = (f"x,{csv_record(random_cells(rng))}" for _ in range(300))
        records = [rng.choice([record] * 9 + edge_cases) for record in regular_records]
        records.insert(150, '"' + "longer than a split\n" * 60 + '"')
        (tmp_path / name).write_bytes(
            "".join(f"{record}\n" for record in records).encode()
        )
        data = (record for record in records if record not in skipped)
        expected += [
            (f"file:{tmp_path / name}", *numbered) for numbered in enumerate(data, 1)
        ]

    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    configure(
        {"spark.sql.files.openCostInBytes": 0, "spark.sql.files.minPartitionNum": 1}
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert bag(split_records(spark, [str(tmp_path)]).drop("modified", "fault")) == bag(
        expected
    )


@pytest.mark.parametrize(
    ("ending", "line_ends", "split_bytes"),
    [
        ("csv", ["\n"], 10**7),
        ("csv", ["\n"], 20_000),
        ("csv", ["\r\n"], 17_000),
        ("csv.gz", ["\n", "\r\n"], 20_000),
    ],
)
def test_fields_and_positions_are_preserved_across_file_layouts(
    spark, configure, tmp_path, ending, line_ends, split_bytes
):
    rng, records, accepted, rejected = Random(2), [], [], []
    for _ in range(4000):
        fields = [
            random_cells(rng)[0] for _ in range(rng.choice([1, 2, 13, 13, 14, 15, 16]))
        ]
        record = csv_record(fields, quote_all=rng.random() < 0.2)
        records += [record, *rng.choice([[]] * 9 + [[""], ["  "], ['# a,"b']])]
        if record.strip(" "):
            position = len(accepted) + len(rejected) + 1
            padded = [field or None for field in fields] + [None] * (14 - len(fields))
            accepted += [(position, *padded)] if len(fields) <= 14 else []
            rejected += [(position, len(fields), record)] if len(fields) > 14 else []
    text = (
        "".join(line + rng.choice(line_ends) for line in records[:-1]) + records[-1]
    ).encode()
    content = gzip.compress(text) if ending.endswith("gz") else text
    (tmp_path / f"{PHENO.name}.{ending}").write_bytes(content)

    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    scan = DumpScan(read_folder_records(spark, str(tmp_path), [PHENO]), every_cell=True)
    rows = dumps_from_scan(scan)[PHENO].select("line_no", *PHENO.columns)
    assert bag(rows) == bag(accepted)
    assert bag(scan.rejects().select("position", "n_cells", "raw_text")) == bag(
        rejected
    )
    if ending == "csv":
        assert rows.rdd.getNumPartitions() >= len(text) // split_bytes


def test_record_terminator_is_excluded_from_fields(spark, tmp_path):
    (tmp_path / f"{CHEM_DISEASE.name}.csv").write_bytes(
        b'a,,,b,D1,,,,,NA\r\n"c\r\nd",,,e,D2\r\n'
    )
    dump = open_dumps(spark, {CHEM_DISEASE: str(tmp_path)})[CHEM_DISEASE]
    actual = dump.select("chemicalname", "diseaseid", "pubmedids")
    assert bag(actual) == bag([("a", "D1", None), ("c\r\nd", "D2", None)])


def test_reads_dump_from_plain_and_gzip_files(spark, tmp_path, caplog):
    raw_dir = tmp_path / "raw [1]"
    raw_dir.mkdir()
    (raw_dir / f"{CHEM_DISEASE.name}.csv").write_bytes(
        b'# heading\r\n\r\n  \r\nb#x, 007,"NA","two\n# lines"\r\nlong,,,,,,,,,,\r\nfull,,,,,,,,,1|2'
    )
    (raw_dir / f"{CHEM_DISEASE.name}.csv.gz").write_bytes(
        gzip.compress(b"hidden by its plain twin\n")
    )
    (raw_dir / f"{CHEM_DISEASE.name}.12.csv.gz").write_bytes(
        gzip.compress(b'"a ""q"" \\",none\n')
    )
    (raw_dir / f"{CHEM_DISEASE.name}.notes.txt").write_text("not a dump\n")
    (raw_dir / f"{PHENO.name}.csv").write_text("spare" + "," * 13 + "cell\n")

    rejects = rejected_records(spark, str(tmp_path))
    dumps = open_dumps(spark, str(raw_dir), rejects, every_cell=True)

    columns = ["file_no", "line_no", *CHEM_DISEASE.columns[:4], "pubmedids"]
    assert bag(dumps[CHEM_DISEASE].select(columns)) == bag(
        [
            (0, 1, "b#x", " 007", None, "two\n# lines", None),
            (0, 3, "full", None, None, None, "1|2"),
            (12, 1, 'a "q" \\', "none", None, None, None),
        ]
    )
    assert bag(dumps[PHENO].select("chemicalname", "extra")) == bag([("spare", "cell")])
    assert dumps[EXPOSURE].isEmpty() and f"no dump of {EXPOSURE.name}" in caplog.text
    assert bag(rejects.read()) == bag(
        [(CHEM_DISEASE.name, 0, 2, "too_long", 11, "long,,,,,,,,,,")]
    )


def test_plain_file_shadows_only_its_gzip_copy_without_collecting_file_names(
    spark, tmp_path, monkeypatch
):
    for file_no in range(40):
        (tmp_path / f"{PHENO.name}.{file_no}.csv.gz").write_bytes(
            gzip.compress(b"packed\n")
        )
        (tmp_path / f"{PHENO.name}.{file_no}.csv").write_text("plain\n")
    (tmp_path / f"{EXPOSURE.name}.v2.csv").write_text("not a dump\n")
    monkeypatch.delattr(files, "find")
    [(source, records)] = read_folder_records(
        spark, str(tmp_path), [PHENO, EXPOSURE]
    ).items()
    assert source == PHENO and bag(records.select("record")) == bag([["plain"]] * 40)


def test_materializes_only_one_row_per_split(spark, configure, tmp_path):
    lines = (f'{n},"two\nlines"\n' if n % 3 else f"{n},plain\n" for n in range(30_000))
    (tmp_path / "a.csv").write_text("".join(lines))
    configure({"spark.sql.files.maxPartitionBytes": 50_000})
    with measured_work(spark) as metrics:
        records = split_records(spark, [str(tmp_path)])
        # The second pass must reuse the first pass's splits, even if the config has changed.
        configure({"spark.sql.files.maxPartitionBytes": 70_000})
        offsets = records.selectExpr(
            "record_no - int(substring_index(record, ',', 1))"
        ).collect()
    assert offsets == [(1,)] * 30_000
    assert metrics.rows_written <= 2 * 10 and metrics.rows_shuffled <= 4 * 10


@pytest.mark.parametrize("split_bytes", [10**7, 3000])
def test_truncates_oversized_records_and_unclosed_quotes(
    spark, configure, tmp_path, split_bytes
):
    within_limit, oversized = ('"' + "x\n" * n_lines + '"' for n_lines in (2400, 9000))
    unclosed = 'b,"' + "z\n" * 20_000
    (tmp_path / "a.csv").write_text(
        "\n".join([within_limit, oversized, "w" * 7000, "a", unclosed])
    )
    (tmp_path / "b.csv").write_text('c\n"short')
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    actual = split_records(spark, [str(tmp_path)], most_bytes=5000).drop(
        "path", "modified"
    )
    assert bag(actual) == bag(
        [
            (1, within_limit, None),
            (2, oversized[:1000], "oversized"),
            (3, "w" * 1000, "oversized"),
            (4, "a", None),
            (5, unclosed[:1000], "unclosed_quote"),
            (1, "c", None),
            (2, '"short', "unclosed_quote"),
        ]
    )


def test_reads_dump_up_to_unclosed_quote(spark, tmp_path):
    (tmp_path / f"{PHENO.name}.csv").write_text('kept\n"open\nlost\n')
    rejects = rejected_records(spark, str(tmp_path))
    dump = open_dumps(spark, {PHENO: str(tmp_path)}, rejects)[PHENO]
    assert bag(dump.select("chemicalname")) == bag([["kept"]])
    assert bag(rejects.read()) == bag(
        [(PHENO.name, 0, 2, "unclosed_quote", None, '"open\nlost')]
    )


def test_move_does_not_overwrite_target(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(OSError, match="cannot move"):
        files.move(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    with pytest.raises(FileExistsError):
        files.NewDirectory(spark, str(tmp_path))
    assert (tmp_path / "b").read_text() == "b"
