"""Text corpus preprocessing for LLM training. Nothing else in the library imports this package.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
handles edge cases the same way:

- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Null text is treated as an empty string. Text is never truncated.
- Other columns are ignored, regardless of name, unless an operator documents that it reads them.
- Empty input produces an empty result with the usual schema.
"""

from pyspark import TaskContext

from tillroll.llm.memory import register_memory_trim

if TaskContext.get():
    register_memory_trim()
