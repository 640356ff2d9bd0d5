from doseledger.sources.files import FolderClient


def test_listing_preserves_special_characters_in_names(spark, tmp_path):
    names = [
        "a, b",
        "back\\slash",
        "line\nbreak",
        "plain",
        "zw\N{LATIN SMALL LETTER O WITH DIAERESIS}lf=%20",
    ]
    for name in names:
        (tmp_path / name).mkdir()
    client = FolderClient(spark, tmp_path)
    assert client.matching("*") == [f"{client.location}/{name}" for name in names]
    assert client.matching("plain") == [f"{client.location}/plain"]
    assert client.matching("absent") == client.matching("absent/*") == []
