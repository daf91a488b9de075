"""Operators that turn crawled pages, documents and chat logs into training text.

Each module holds one operator as DataFrame functions; ``queries`` applies them to whole tables.
"""
