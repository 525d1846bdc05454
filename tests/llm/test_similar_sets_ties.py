import numpy as np

from policyflow.llm.similar_sets import tied_rows


def components(n, pairs):
    root = list(range(n))
    for a, b in pairs:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if r == old else r for r in root]
    return root


def test_near_copies_come_out_as_a_pair_per_row():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 256, (3, 64), dtype=np.uint8)
    group = np.repeat([0, 1, 2], [300, 200, 1])
    sketch = base[group].copy()
    changed = draw.random(sketch.shape) < 0.12  # most rows agree with each other in 70 to 85 %
    sketch[changed] = draw.integers(0, 256, changed.sum(), dtype=np.uint8)
    node = np.arange(len(group))
    key = np.zeros(len(group), dtype=np.int64)
    a, b = tied_rows(key, node, sketch, 0.55)
    assert len(a) == len(group) - 3
    assert components(len(group), zip(a, b)) == [int(np.flatnonzero(group == g)[0]) for g in group]


def test_keys_are_told_apart_and_a_node_is_not_tied_to_itself():
    sketch = np.zeros((5, 64), dtype=np.uint8)
    a, b = tied_rows(np.array([1, 1, 2, 2, 3]), np.array([4, 4, 5, 6, 7]), sketch, 0.55)
    assert (a.tolist(), b.tolist()) == ([6], [5])
