"""Operations for preparing language-model training data at scale.

Every module works on DataFrames of ``documents`` (``doc_id``, ``text``,
``source``, ...), ``conversations``, ``pages`` or ``benchmark`` items and can
be used on its own; :mod:`cinelake.llm.queries` applies them to landed tables.
"""
