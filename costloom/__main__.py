from costloom.cli import main

main()
