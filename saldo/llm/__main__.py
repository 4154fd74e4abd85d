from saldo.llm.cli import main

main()
