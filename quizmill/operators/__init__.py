"""Operators on questions and answers: uploads, staging, CRUD by key, grading and attempts."""
