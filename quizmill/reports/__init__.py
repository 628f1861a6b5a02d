"""The seven standard reports on questions and students, and their CSV export."""
