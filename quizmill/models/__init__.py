"""Statistical models of students and questions."""
