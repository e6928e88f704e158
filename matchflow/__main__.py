from matchflow.cli import main

main()
