import os

import numpy as np
import pyarrow as pa
from rewardflow.llm.rows import frees_memory


def resident_mb() -> int:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20


def test_a_worker_gives_back_what_a_task_freed():
    kept = []

    def work(batches):
        for b in batches:
            blocks = [np.ones(12_000) for _ in range(3_000)]
            kept.append(np.ones(12_000))  # lies behind the freed blocks, so that the heap cannot just shrink
            yield b
            del blocks

    batch = pa.RecordBatch.from_pydict({"n": [1, 2]})
    before = resident_mb()
    assert list(frees_memory(work)(iter([batch, batch]))) == [batch, batch]
    assert resident_mb() < before + 100
