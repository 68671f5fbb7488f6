"""Jobs that write data: build steps, their orchestration, and the quality gate before publishing."""
