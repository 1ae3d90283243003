"""Run a job with `python -m tillcast`, or by passing this file to spark-submit."""

from tillcast.cli import main

if __name__ == "__main__":
    main()
