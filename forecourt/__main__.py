"""Run a job: ``python -m forecourt JOB SOURCE [options]``."""

from forecourt.cli import main

if __name__ == "__main__":
    main()
