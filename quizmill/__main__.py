"""Run a job: ``python -m quizmill --help``."""

from quizmill.cli import main

if __name__ == "__main__":
    main()
