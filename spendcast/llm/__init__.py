"""Operators that prepare text corpora for training language models.

Each module holds one operator and a job that applies it to whole tables:
url_filter, chat_format, license_scan, quality_rules, secret_scan,
token_files, page_text, contamination, near_duplicates, packing, toxicity,
periodic_runs and conversation_repair.
"""
