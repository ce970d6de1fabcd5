from prevalens.cli import main

main()
