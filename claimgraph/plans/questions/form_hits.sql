-- Each valid form with every node whose name holds its term.
SELECT * EXCLUDE text FROM $valid_forms JOIN $node_texts ON contains(text, needle)
