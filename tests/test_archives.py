"""Archives made up for the test: members are cut apart, dealt out and read by label."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from fiscalflow import schemas
from fiscalflow.plans import ingest
from fiscalflow.sources import archives
from fiscalflow.sources.archives import archived_csv_rows, packed_members, read_archives, unpack_archives


def archive(members: dict[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as target:
        for name, content in members.items():
            target.writestr(name, content)
    return buffer.getvalue()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_LZMA])
def test_members_by_suffix(spark, tmp_path, method):
    members = {"a.csv": b"x" * 3_000_000, "é b.csv": bytes(range(256)) * 9, "c.CSV": b"no", "in/d.csv": b"no", "empty.csv": b"", "e.txt": b"no"}
    (tmp_path / "one.zip").write_bytes(archive(members, method))
    (tmp_path / "none.zip").write_bytes(archive({"readme": b"x"}, method))
    found = {(row["archive"], row["member"]): bytes(row["content"]) for row in unpack_archives(read_archives(spark, str(tmp_path))).collect()}
    assert found == {("one.zip", name): members[name] for name in ("a.csv", "é b.csv", "empty.csv")}


def test_members_of_one_archive_go_to_tasks_of_their_own(spark):
    content = archive({f"{k}.csv": b"x" * 1000 for k in range(8)})
    packed = packed_members(spark.createDataFrame([("a.zip", content)], "path string, content binary"), ".csv")
    tasks = packed.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert [row["count"] for row in tasks] == [1] * 8


def test_cells_are_read_by_label(spark):
    text = '﻿B,A,"odd, label"\n1,"two\nlines ""quoted""",\n3\n'.encode()
    rows = archived_csv_rows(spark.createDataFrame([("/x/a.zip", archive({"l.csv": text, "l.txt": b"A\n9\n", "e.csv": b""}))], "path string, content binary"), {".csv": ["A", "none", "B"], ".txt": ["A"]})
    assert sorted(map(tuple, rows.collect())) == [
        ("a.zip", "l.csv", 1, ['two\nlines "quoted"', None, "1"]), ("a.zip", "l.csv", 2, [None, None, "3"]), ("a.zip", "l.txt", 1, ["9"]),
    ]


def test_a_damaged_member_fails_the_load_and_leaves_the_tables(spark, tmp_path):
    header = ",".join(label for label, _ in schemas.HEADER_LABELS)
    good = archive({"1_Cabecalho.csv": f"{header}\n{'7' * 44}\n".encode()}, zipfile.ZIP_STORED)
    files = "path string, content binary"
    loaded = ingest.load_archives(spark.createDataFrame([("a.zip", good)], files), str(tmp_path))
    assert [row["chave_acesso"] for row in loaded.collect()] == ["7" * 44]
    with pytest.raises(Exception, match="checksum"):
        ingest.load_archives(spark.createDataFrame([("a.zip", good.replace(b"777", b"778", 1))], files), str(tmp_path))
    again = ingest.VersionedTables(spark, str(tmp_path)).read("headers")
    assert [row["chave_acesso"] for row in again.collect()] == ["7" * 44]


def test_a_member_is_unpacked_without_a_second_copy():
    """A repetitive member made up for the test."""
    import tracemalloc
    import zlib

    text = b"0123456789abcdef" * 2_000_000
    packer = zlib.compressobj(wbits=-15)
    packed = packer.compress(text) + packer.flush()
    tracemalloc.start()
    try:
        content = archives._whole(archives._Unpacked("a.csv", zipfile.ZIP_DEFLATED, zlib.crc32(text), packed))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 1.5 * len(text)
    assert content.to_pylist() == [text]


def test_on_a_cluster_an_executor_unpacks_one_member_at_a_time():
    """Settings of a cluster made up for the test; no session is started for them."""
    from types import SimpleNamespace

    from fiscalflow.session import whole_executor

    def needs(master, **conf):
        profile = whole_executor(SimpleNamespace(sparkContext=SimpleNamespace(master=master, getConf=lambda: {f"spark.executor.{k}": v for k, v in conf.items()})))
        return profile and profile.taskResources["cpus"].amount

    assert needs("yarn", cores="5") == needs("local-cluster[2,5,1024]") == 5
    assert needs("local[8]", cores="5") is None and needs("yarn") is None
