"""Operators that turn a large text corpus into training data. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and texts are never truncated;
- documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text;
- rows with the same id and text count as one document, and each row gets that document's result;
- other columns are ignored regardless of name, but a result column overwrites an input column of the same name;
- empty input produces an empty result.
"""
