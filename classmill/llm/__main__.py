from classmill.llm.cli import main

main()
