from rowtide.cli import main
from rowtide.llm import jobs

if __name__ == "__main__":
    main(areas=[jobs])
