"""The cache of encoded chunks: bounded, and without encoding frequent chunks again and again."""

from pagetables.llm.pieces import ChunkIds


def test_chunks_that_come_back_are_encoded_once():
    encoded = []

    def encode(chunks):
        encoded.extend(chunks)
        return [list(x.encode()) for x in chunks]

    ids = ChunkIds(encode, most=10)
    for i in range(50):
        chunks = ["often", f"new{i}", "also", f"other{i}", "often"]
        flat, lengths = ids(chunks)
        assert bytes(flat.tolist()).decode() == "".join(chunks)
        assert lengths.tolist() == [len(x) for x in chunks]
        assert len(ids.numbers) <= 10
    assert encoded.count("often") == encoded.count("also") == 1


def test_more_chunks_than_the_cache_holds():
    ids = ChunkIds(lambda chunks: [[len(x)] for x in chunks], most=3)
    for _ in range(3):
        flat, _ = ids(["a", "bb", "ccc", "dddd", "eeeee"])
        assert flat.tolist() == [1, 2, 3, 4, 5]
