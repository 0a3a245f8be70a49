"""Operators that prepare large text collections for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables ``documents``, ``pages`` and ``benchmark``.
Nothing outside this subpackage imports it.
"""
