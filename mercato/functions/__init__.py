"""Column expressions shared by reports, and reference-SQL text helpers."""
