"""All credentials are made up for the tests."""

from rfmkit.llm.secrets import scan_secrets


def test_widely_copied_values_are_not_live(spark):
    """Copied within one source, copied over sources, and held by one document."""
    rows = [(k, "one", "token = copiedwithinonesource") for k in range(25)]
    rows += [(100 + k, f"s{k}", "token = copiedovermanysources") for k in range(3)] + [(200, "one", "token = heldbyonedocument"), (201, None, None)]
    found = {r.doc_id: [s.live for s in r.secrets] for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert found == {k: [False] for k in [*range(25), 100, 101, 102]} | {200: [True], 201: []}
