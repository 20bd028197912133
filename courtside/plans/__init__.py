"""End-to-end jobs. Every public job takes (spark, root, ...) where ``root`` is
the folder holding the landed tables, and returns a lazy DataFrame."""
