import base64
import gzip
import hashlib
import io
from collections import defaultdict

from pyspark.sql import functions as F

from formline.llm import warc


def plain_archive(rows, min_bytes):
    """Expected (page_id, bytes, digest, type, refers_to) of each page."""
    first = defaultdict(list)
    for page_id, _, html in rows:
        first[html or ""].append(page_id)
    found = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        ids = [i for i in first[html or ""] if i is not None]
        again = bool(ids) and page_id != min(ids) and len(payload) >= min_bytes
        found.append((page_id, len(payload), digest, "revisit" if again else "response", min(ids) if again else None))
    return sorted(found, key=str)


def round_trip(spark, rows, folder, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("size", F.lit("x"))
    warc.write_archives(warc.page_records(pages.repartition(3), **options), folder, max_bytes=20_000)
    return warc.read_archives(spark, folder)


def test_pages_come_back_from_archives(spark, tmp_path):
    large = "".join(f"<p>größe {i * i}</p>" for i in range(20_000))
    texts = ["<p>a</p>", "<p>b</p>\r\n\r\n", "", None, "é" * 3000, large, "<p>a</p>"]
    rows = [(i * 7 % 60, f"http://a.example/{i}", texts[i % 7]) for i in range(60)]
    rows += [(None, None, "<p>a</p>"), (None, "http://b.example/\r\nWARC-Type: x", "no other"), (99, "http://a.example/", "twice"), (99, "http://a.example/", "twice")]
    for min_bytes in (0, 5):
        folder = str(tmp_path / str(min_bytes))
        read = round_trip(spark, rows, folder, min_bytes=min_bytes)
        got = warc.archived_pages(read).collect()
        assert sorted((tuple(r)[:5] for r in got), key=str) == plain_archive(rows, min_bytes)
        assert all(r.intact for r in got if r.record_type == "response")
        bodies = {r.record_id: bytes(r.payload).decode() for r in read.where("record_type = 'response' and record_id <> '<urn:page:>'").collect()}
        for page_id, _, html in rows:
            if f"<urn:page:{page_id}>" in bodies:
                assert bodies[f"<urn:page:{page_id}>"] == (html or "")


def test_conditions_reach_the_reader(spark, tmp_path):
    read = round_trip(spark, [(i, f"http://{'ab'[i % 2]}.example/{i}", "same") for i in range(10)], str(tmp_path))
    some = read.where("record_type = 'revisit' and target_uri like 'http://a.%'")
    assert {r.record_id for r in some.collect()} == {f"<urn:page:{i}>" for i in (2, 4, 6, 8)}
    reader = warc.ArchiveReader(str(tmp_path), payload=False)
    conditions = [warc.ds.EqualTo(("record_type",), "revisit"), warc.ds.GreaterThan(("record_id",), "x")]
    assert list(reader.pushFilters(conditions)) == conditions[1:]
    found = [row for p in reader.partitions() for row in reader.read(p)]
    assert len(found) == 9 and all(row[1] == "revisit" for row in found)
    assert warc.read_archives(spark, str(tmp_path), payload=False).where("payload is not null").count() == 0


class Counted(io.BytesIO):
    """Counts the bytes that a reader takes."""

    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


def test_unwanted_payloads_are_jumped_over():
    noise = b"".join(hashlib.sha1(b"%d" % i).digest() for i in range(50_000))
    raw = [warc.record_bytes({"WARC-Type": kind}, warc.HTTP_HEAD % len(noise) + noise) for kind in ("response", "request", "response")]
    for data, jumps in ((b"".join(map(warc.compressed, raw)), True), (b"".join(raw), True), (b"".join(map(gzip.compress, raw)), False), (gzip.compress(b"".join(raw)), False)):
        file = Counted(data)
        (found,) = warc.records(file, lambda headers: headers["warc-type"] == "request")
        assert found[1] == noise
        assert not jumps or file.taken < 1.1 * len(noise)


def test_no_pages_and_unfinished_files(spark, tmp_path):
    folder = tmp_path / "none"
    assert warc.archived_pages(round_trip(spark, [], str(folder))).count() == 0
    (folder / "_left_by_a_lost_task.warc.gz").write_bytes(b"half a record")
    assert warc.read_archives(spark, str(folder)).count() == 0
