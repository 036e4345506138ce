"""Text corpus preprocessing for LLM training. Nothing else in Starloom depends on this package."""

from starloom.llm.bpe import Tokenizer, encode_documents
from starloom.llm.chat import (
    HEADER_FORMAT,
    INSTRUCTION_FORMAT,
    ChatFormat,
    format_conversations,
)
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.neighbours import IndexSettings, VectorIndex
from starloom.llm.packing import assemble_sequences, pack_documents, sequence_costs
from starloom.llm.pii import Recognizer, find_pii, redact_pii
from starloom.llm.quality import QualityRules, assess_quality
from starloom.llm.secret_scan import find_secrets, redact_secrets
from starloom.llm.simhash import drop_near_duplicates, simhash_groups
from starloom.llm.substring_dedup import dedup_substrings

__all__ = [
    "HEADER_FORMAT",
    "INSTRUCTION_FORMAT",
    "ChatFormat",
    "IndexSettings",
    "QualityRules",
    "Recognizer",
    "Tokenizer",
    "VectorIndex",
    "assemble_sequences",
    "assess_quality",
    "dedup_lines",
    "dedup_substrings",
    "drop_near_duplicates",
    "encode_documents",
    "find_pii",
    "find_secrets",
    "format_conversations",
    "pack_documents",
    "redact_pii",
    "redact_secrets",
    "sequence_costs",
    "simhash_groups",
]
