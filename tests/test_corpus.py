"""The corpus reader takes every file of a folder."""

from tessera.sources.corpus import read_corpus


def test_hidden_and_empty_files_are_documents(spark, tmp_path):
    texts = {"_notes.txt": "a b", "ok.txt": "line\r\nnext", "_x/in.txt": "é", "a/b/c/d/deep.txt": "far", "a/b/near.txt": "n", ".dot": "d", "empty.txt": ""}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "nothing" / "here").mkdir(parents=True)
    rows = read_corpus(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in rows} == texts
    assert all(row.n_chars == len(row.text) for row in rows)
