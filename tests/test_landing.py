"""Tests for landing delivered files. All data, including the corrupt files, is synthetic."""

import gzip
from codecs import BOM_UTF8
from random import Random
from uuid import uuid4

import pytest

from claimgraph.sources import landing
from claimgraph.sources.landing import land_files, measure_files
from claimgraph.sources.listing import list_files
from tests.support.tables import bag

FILE_CONTENTS = {
    "big.csv": "".join(f"{n * 7919 % 5000}\n" for n in range(5000)).encode(),
    "odd 100%+[x]=é.csv": b'# comment\n\n \r\nsame\nsame\n"two\nlines"\n',
    "empty.csv": b"",
    "marked.csv": BOM_UTF8 + b"a byte order mark\r\n",
    "open.csv": b"one\nwithout an end",
}


def write_input_files(folder, contents=FILE_CONTENTS):
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / f"{name}.gz").write_bytes(gzip.compress(content))
    return folder


def landed(raw_dir):
    return {path.name: path.read_bytes() for path in raw_dir.glob("[!.]*")}


def land(spark, *args):
    return dict(land_files(spark, *map(str, args[:2]), *args[2:]).collect())


def test_landing_preserves_bytes_and_skips_existing_files(spark, tmp_path):
    delivery_dir = write_input_files(tmp_path / "delivery")
    raw_dir = tmp_path / "new" / "raw [1]"
    assert land(spark, delivery_dir, raw_dir) == dict.fromkeys(FILE_CONTENTS, "landed")
    mtimes = {path: path.stat().st_mtime_ns for path in raw_dir.iterdir()}
    assert land(spark, delivery_dir, raw_dir) == dict.fromkeys(FILE_CONTENTS, "skipped")
    assert landed(raw_dir) == FILE_CONTENTS
    assert {path: path.stat().st_mtime_ns for path in raw_dir.iterdir()} == mtimes
    assert len(list(delivery_dir.iterdir())) == len(FILE_CONTENTS)
    sizes = [
        (name, len(text.splitlines()), len(text))
        for name, text in FILE_CONTENTS.items()
        if text
    ]
    assert bag(measure_files(spark, str(raw_dir))) == bag(sizes)


def test_lands_arbitrary_bytes_on_hadoop_only_uri_scheme(spark, tmp_path):
    contents = {
        "noise": Random(1).randbytes(100_000),
        "only a mark": BOM_UTF8,
        "two marks": BOM_UTF8 * 2 + b"x,",
        "ends like a mark": BOM_UTF8 + "¿".encode(),
        "empty last cell": b"a\n,",
        "line feeds": b"\n\n",
    }
    delivery_dir = write_input_files(tmp_path / "delivery", contents)
    for name, members in {
        "members": [b"a", b"b\n"],
        "open members": [b"a\n", b"b\r"],
    }.items():
        (delivery_dir / f"{name}.gz").write_bytes(b"".join(map(gzip.compress, members)))
        contents[name] = b"".join(members)
    mount_table = f"store{uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    uris = [f"viewfs://{mount_table}/data/{name}" for name in ("delivery", "raw")]
    assert land(spark, *uris) == dict.fromkeys(contents, "landed")
    assert landed(tmp_path / "raw") == contents
    assert bag(list_files(spark, uris[1], "*").select("name")) == bag(
        [name] for name in contents
    )


def test_truncated_file_is_not_landed(spark, tmp_path, configure):
    configure({"spark.sql.files.ignoreCorruptFiles": True})
    delivery_dir = write_input_files(tmp_path / "delivery")
    raw_dir = tmp_path / "raw"
    original_bytes = (delivery_dir / "big.csv.gz").read_bytes()
    (delivery_dir / "big.csv.gz").write_bytes(
        original_bytes[: len(original_bytes) // 2]
    )
    with pytest.raises(Exception, match="big.csv.gz"):
        land(spark, delivery_dir, raw_dir)
    assert landed(raw_dir) == {}

    (delivery_dir / "big.csv.gz").write_bytes(original_bytes)
    land(spark, delivery_dir, raw_dir)
    assert landed(raw_dir) == FILE_CONTENTS


def test_lands_files_in_bounded_batches(spark, tmp_path, monkeypatch):
    batch_sizes, land_batch = [], landing._land
    monkeypatch.setattr(
        landing,
        "_land",
        lambda *args: batch_sizes.append(len(args[-1])) or land_batch(*args),
    )
    contents = {f"{n}.csv": f"{n}\n".encode() for n in range(12)}
    delivery_dir = write_input_files(tmp_path / "delivery", contents)
    raw_dir = tmp_path / "raw"
    (raw_dir / "archive").mkdir(parents=True)
    for path in (raw_dir / "0.csv", raw_dir / "archive" / "1.csv"):
        path.write_bytes(contents[path.name])
    assert land(spark, delivery_dir, raw_dir, 5) == dict.fromkeys(
        contents, "landed"
    ) | {"0.csv": "skipped"}
    assert batch_sizes == [5, 5, 1]


def test_empty_delivery_is_noop_and_empty_file_lands_once(spark, tmp_path):
    def run_landing():
        return dict(land_files(spark, str(tmp_path), str(tmp_path / "raw")).collect())

    assert run_landing() == {}
    (tmp_path / "empty.gz").write_bytes(gzip.compress(b""))
    assert run_landing() == {"empty": "landed"}
    (tmp_path / "later.gz").write_bytes(gzip.compress(b"text\n"))
    assert run_landing() == {"empty": "skipped", "later": "landed"}
