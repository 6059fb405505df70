"""Applying the ordered adds of one Bloom filter where its calls and layers are gathered.

Only the last layer takes items. Until it is full, calls are tested and set one
after another. All calls after that find its bits as they will stay, so they
are tested at once, and those not found go on to the next layer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

CHUNK = 1 << 14  # calls whose bit positions are worked out together


def filler(by: Sequence[str], order: str) -> Callable:
    """A function of one filter's calls ``(order, _h1, _h2)`` and its state.

    The state has a row ``(layer, n_bits, n_hashes, room)`` per layer that it
    has or may need, and its words ``(layer, word, bits)``. The result has a
    row ``(order, is_new, rejected, layer)`` per call, and all words of the
    layers that took items.
    """
    by = list(by)

    def fill(calls, state):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        calls = calls.sort_by(order)
        h1, h2 = calls["_h1"].to_numpy(), calls["_h2"].to_numpy()
        n = len(h1)
        # The first call of each item; its repeats follow it.
        same = np.lexsort((np.arange(n), h2, h1))
        starts = np.ones(n, bool)
        starts[1:] = (np.diff(h1[same]) != 0) | (np.diff(h2[same]) != 0)
        first = np.empty(n, np.int64)
        first[same] = same[starts][np.cumsum(starts) - 1]
        left = np.flatnonzero(first == np.arange(n))

        held = state.filter(pc.is_valid(state["word"])).sort_by("layer")
        held_layers, words, bits_of = (held[c].to_numpy() for c in ("layer", "word", "bits"))
        sizes = state.filter(pc.is_null(state["word"])).sort_by("layer")
        taken_by = np.full(n, -1)
        filled = []
        for layer, n_bits, k, room in zip(*(sizes[c].to_pylist() for c in ("layer", "n_bits", "n_hashes", "room"))):
            if not len(left):
                break
            bits = np.zeros(-(-n_bits // 64) * 64, np.uint8)
            mine = slice(*np.searchsorted(held_layers, [layer, layer + 1]))
            bits.reshape(-1, 64)[words[mine]] = np.unpackbits(
                bits_of[mine].astype("<i8").view(np.uint8), bitorder="little").reshape(-1, 64)

            def places_of(rows, i):
                step = h2[rows] % max(n_bits - 1, 1) + 1 if n_bits > 1 else 0
                return (h1[rows] % n_bits + i * step) % n_bits

            at, new, view = 0, [], memoryview(bits)
            while room > len(new) and at < len(left):
                chunk = left[at:at + min(CHUNK, room - len(new))]
                for row, places in zip(chunk.tolist(), places_of(chunk[:, None], np.arange(k)).tolist()):
                    for place in places:
                        if not view[place]:
                            new.append(row)
                            for p in places:
                                view[p] = 1
                            break
                at += len(chunk)
            left = left[at:]
            if new:
                taken_by[new] = layer
                whole = np.packbits(bits, bitorder="little").view("<i8")
                set_words = np.flatnonzero(whole)
                filled.append((np.full(len(set_words), layer), set_words, whole[set_words]))
            found = np.arange(len(left))
            for i in range(k):
                found = found[bits[places_of(left[found], i)] == 1]
            left = np.delete(left, found)

        rejected = np.zeros(n, bool)
        rejected[left] = True
        is_new = taken_by >= 0
        layers, places, values = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*filled)) if filled else [np.zeros(0, np.int64)] * 3
        m = len(places)
        names = calls.select(by).take(np.zeros(n + m, np.int64))
        columns = {
            order: pa.concat_arrays([calls[order].combine_chunks(), pa.nulls(m, calls[order].type)]),
            "is_new": pa.concat_arrays([pa.array(is_new), pa.nulls(m, pa.bool_())]),
            "rejected": pa.concat_arrays([pa.array(rejected[first]), pa.nulls(m, pa.bool_())]),
            "layer": pa.array(np.concatenate([taken_by, layers]), pa.int32(), mask=np.concatenate([~is_new, np.zeros(m, bool)])),
            "word": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(places, pa.int64())]),
            "bits": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(values, pa.int64())]),
        }
        for name, column in columns.items():
            names = names.append_column(name, column)
        return names

    return fill
