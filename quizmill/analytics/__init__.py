"""Analyses of votes, subjects, learning, engagement and copying."""
