"""Compaction of small files: every byte comes back, packs keep their size, changes are noticed."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import tempfile

import pytest

from rowmill.sources import compact


@pytest.fixture
def folder():
    """Files of 1 to 5,000 bytes, some of which are no text at all."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rng = random.Random(1)
    for i in range(60):
        os.makedirs(f"{root}/in/batch-{i % 3}", exist_ok=True)
        with open(f"{root}/in/batch-{i % 3}/{i}.txt", "wb") as f:
            f.write(rng.choice([rng.randbytes(rng.randint(1, 5000)), b"\xef\xbb\xbfone\r\n\ntwo", "é\n".encode() * rng.randint(1, 900)]))
    return root


def contents(root):
    return {os.path.relpath(p, f"{root}/in"): open(p, "rb").read() for p in glob.glob(f"{root}/in/*/*")}


@pytest.mark.parametrize("pack_bytes", [1000, 20_000, compact.PACK_BYTES])
def test_files_are_restored_from_few_even_packs(spark, folder, pack_bytes):
    found = compact.run_compaction(spark, f"{folder}/in", f"{folder}/out", pack_bytes)
    whole = contents(folder)
    assert {tuple(r) for r in found.collect()} == {
        (name, c.count(b"\n"), len(c), hashlib.sha256(c).hexdigest()) for name, c in whole.items()
    }
    packs = glob.glob(f"{folder}/out/part-*")
    assert len(packs) <= 1 + sum(map(len, whole.values())) // pack_bytes
    for pack in packs:
        assert sum(len(r["content"]) for r in spark.read.parquet(pack).collect()) <= pack_bytes


def test_a_changed_byte_is_noticed(spark, folder):
    found = compact.run_compaction(spark, f"{folder}/in", f"{folder}/out")
    path = f"{folder}/in/batch-0/0.txt"
    with open(path, "r+b") as f:
        first = f.read(1)
        f.seek(0)
        f.write(bytes([first[0] ^ 1]))
    with pytest.raises(ValueError, match="batch-0/0.txt differs"):
        compact.check_restored(spark, f"{folder}/in", found)
