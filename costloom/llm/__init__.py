"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing."""

from costloom.llm.bpe import decode, encode
from costloom.llm.embedding_dedup import GraphIndex, embedding_duplicates
from costloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from costloom.llm.html_text import extract_main_text
from costloom.llm.language_id import (
    identify_languages,
    keep_identified,
    train_language_model,
)
from costloom.llm.license_templates import Template
from costloom.llm.licenses import scan_licenses
from costloom.llm.near_dedup import OrderMinHash, drop_near_duplicates, near_duplicates
from costloom.llm.packing import cut_pieces, pack
from costloom.llm.substring_dedup import ParagraphMinHash, remove_repeated_passages
from costloom.llm.toxicity import KernelMachine, score_toxicity, train_toxicity_model

__all__ = [
    "GraphIndex",
    "KernelMachine",
    "OrderMinHash",
    "ParagraphMinHash",
    "Template",
    "cut_pieces",
    "decode",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "embedding_duplicates",
    "encode",
    "exact_duplicates",
    "extract_main_text",
    "identify_languages",
    "keep_identified",
    "near_duplicates",
    "pack",
    "remove_repeated_passages",
    "scan_licenses",
    "score_toxicity",
    "train_language_model",
    "train_toxicity_model",
]
