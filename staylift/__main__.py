from staylift.cli import main

main()
