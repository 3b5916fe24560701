"""Column functions shared by the jobs: JSON validity, JSON kinds and strict typing."""

from jsonweave.functions.json import is_json_object, json_kind, strict_string, usable, usable_filter

__all__ = ["is_json_object", "json_kind", "strict_string", "usable", "usable_filter"]
